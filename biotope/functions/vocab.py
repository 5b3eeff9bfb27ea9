"""Vocabularies and regular expressions of the extraction rules.

All patterns are Java regular expressions, evaluated by Spark's own regex
functions (``rlike``, ``regexp_extract_all``, ``regexp_replace``), so they keep
Java's leftmost-match semantics, its ASCII-only ``(?i)`` case folding and its
``\\b`` word boundary.

Patterns that are tried at every character of an article begin with a look at that
character (``(?=[...])``, the first letters of their words). It changes no match and
spares most characters the word boundary and the list of words.
"""

# Page cleaning rules, applied in this order; every match is replaced by "".
ENVELOPE_RULES = (
    r"(?s)<page>.*?<text.*?>",
    r"(?s)</text.*?</page>",
)
REFERENCE_RULES = (
    r"&lt;ref.*?/ref&gt;",
    r"&lt;ref.*?/&gt;",
    r"<ref>.*?</ref>",
)
FILE_LINK_RULE = r"\[\[File:.*?\n"
CLEAN_RULES = ENVELOPE_RULES + REFERENCE_RULES + (FILE_LINK_RULE,)

# Gate words: a page must mention one of them somewhere.
GATE_WORDS = ("wikispecies", "animalia")
GATE = "(?i)" + "|".join(GATE_WORDS)

# The beginning of a gate word before a character with which matches of the cleaning rules begin: cleaning may
# join such a beginning with the rest of the word.
SPLIT_GATE = "(?i)(?:" + "|".join(w[:n] for w in GATE_WORDS for n in range(1, len(w))) + r")[<&\[]"

# Evidence words that an article is about an animal (group 1). The first one of each line counts, so the match goes
# on to the end of the line.
EVIDENCE = (
    r"(?i)(?=[\[=abcfhilmorsv])(\b\[{0,2}(?:animalia|inhabits?\b|carnivor|herbivor|omnivor|live|behaviou?r|chordata|vertebrate|herd"
    r"|mammal|fish|bird|male|female|swim|run\b|fly|hunt|move)|={1,3}[^\r\n]*?habitat)[^\r\n]*+"
)
MIN_EVIDENCE_WORDS = 2

# Lines that speak of extinction or saurs, from that word to the line end; this many or more mark a fossil taxon.
EXTINCT_LINE = r"(?i)(?=[es])(?:extinct|saur)[^\r\n]*+"
FOSSIL_LINES = 15

# Lead paragraph: a line with the bold title followed by "is"/"are".
LEAD_HEAD = r"\n[^'\n]*?'{3,5}[^']+'{3,5}.*?(is|are).*?"
LEAD_LOCATIONS = LEAD_HEAD + r"(\n|except|\bnot\b)"
LEAD_HABITATS = LEAD_HEAD + r"\n"
LEAD_SENTENCE = LEAD_HEAD + r"\."

# First line of the habitat section, cut at a negation.
HABITAT_SECTION = r"(?i)\n={1,3}[^\n]*?habitat.*?\n{1,2}.*?(\n\n|\bnot\b|\bavoid|\bexcept)"

# Sentences that say where the animal lives (group 1). When a capital letter begins none, no later one of the same
# stretch without a stop does, so the stretch is passed over in a match without group 1.
LOCATION_SENTENCE = (
    r"((?:\.\s)?\n?[A-Z](?>[^.={};]*?(?=[dfhlnopw])(?:\bdistrib|present\s(in|on)|found\s(on|in|through|from)"
    r"|occurs?\s(on|in|through|from|off)|\blocat|\bhabit|\blives?\s|native|widespread))"
    r"[^.={};]*\b[A-Z][^.={};]*\.?\n?)|[A-Z][^.={};]*+"
)
# Subject words other than the title's last word.
SUBJECT_WORDS = r"(?i)they|species|\bit\b"

# Candidate place phrase: up to three words, then capitalised names. The names at the end are
# matched without going back, so a run of thousands of them needs no deep stack.
LOCATION_CANDIDATE = r"([^.,\s]*?\s){0,3}\[{0,2}[A-Z][\p{L}'-]*\b(\s|]|,|\.)(?:[A-Z][\p{L}'-]*+\s?+)*+"

# Location names, in match order.
LOCATIONS = (
    "australia", "madagascar", "new zealand", "galápagos", "new guinea", "america", "europe", "asia",
    "eurasia", "arctic", "antarctic", "africa", "china", "iceland", "japan", "pacific", "atlantic",
    "middle east", "tasmania", "mediterranean",
)
# Qualifiers looked for inside a location match, in order.
QUALIFIERS = ("west", "east", "north", "south", "central", "sub-saharan")
# Qualifiers used to expand a bare location, in order.
EXPANSION_QUALIFIERS = ("west", "north", "east", "south", "central")
# A lead match holding this word ends the lead location scan.
ENDEMIC = "endemic"


def lead_location_pattern(name: str) -> str:
    """Pattern of a location name with up to three preceding words (lead paragraph). The words are tried only where
    one begins or the last match ended: no leftmost match takes in a part of a word."""
    named = r"(?:\[{1,2}|\b)" + name + r"s?n?a?(?:]{1,2}|\b)"
    return r"(?i)(?:\G|(?<![^.,\s]))(?:[^.,\s]*+\s){0,3}" + named + "|" + named


def candidate_location_pattern(name: str) -> str:
    """Pattern of a location name inside a candidate phrase."""
    return r"(?i)(\[{1,2}|\b)" + name + r"s?n?a?(]{1,2}|\b)"


# Habitat words.
HABITAT = (
    r"(?i)(?=[\[bdfglmrstw])\b\[{0,2}(savannah?|woodland|shrubland|grassland|bushland|desert|tundra|seas?(\s|])|river|lake"
    r"|marsh|forest|rainforest|mountain|ground)"
)
# Whole-text habitat words need at least this many occurrences.
FALLBACK_HABITAT_MIN = 3

# Activity time: the nocturnal sentence and the words that add "diurnal".
NOCTURNAL_HEAD = r"(?i) ((they|it|species"
NOCTURNAL_TAIL = r")[^.]*?nocturnal[^A-Za-z])(.*?\.){1,2}"
ALSO_DIURNAL = (
    r"(?i)(diurnal.*?nocturnal)|(nocturnal.*?(although|though|however|but|whereas|except)"
    r".*?(diurnal|day|crepuscular|morning|evening|noon|dawn|dusk))"
)
NOCTURNAL = "nocturnal"
DIURNAL = "diurnal"
