"""Display text of entities and pair answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from biotope.functions.text import cap_first, or_empty


def _listed(label: str, values: Column) -> Column:
    return F.when(F.size(values) > 0, F.concat(F.lit(label + " "), F.array_join(values, ", "))).otherwise(F.lit(label))


def entity_card(title: Column, locations: Column, habitats: Column, activity: Column) -> Column:
    """Title line, then Locations (capitalised), Habitats and Activity time lines."""
    return F.concat_ws(
        "\n",
        cap_first(title),
        _listed("Locations:", F.transform(or_empty(locations), cap_first)),
        _listed("Habitats:", or_empty(habitats)),
        _listed("Activity time:", or_empty(activity)),
    )
