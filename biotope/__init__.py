"""biotope: turn encyclopedia page dumps into an animal entity table and answer
title searches and "can these two meet?" questions over it, all as Spark
DataFrame jobs."""

__version__ = "0.1.0"
