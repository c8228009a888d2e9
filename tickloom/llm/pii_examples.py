"""Synthetic annotated sentences for training the PII model when no labeled data is available.

All values are randomly generated from format templates rather than taken from real people.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    extract_digits,
    luhn_sum,
)

# Placeholders: # is any digit, % a digit from 2 to 9, @ a hex digit and ? the Luhn check digit.
# These formats are PII even without a context keyword.
UNAMBIGUOUS_FORMATS = {
    "phone": (
        *(
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "+1 (%##) %##-####",
            "+## ## #######",
        ),
        *("+## # ## ## ## ##", "+###########", "0% ## ## ## ##", "0%# #### ####"),
    ),
    "card": (
        *(
            "4##############?",
            "5### #### #### ###?",
            "4###-####-####-###?",
            "37## ###### ####?",
        ),
        "5###.####.####.###?",
    ),
    "national_id": ("%##-##-####",),
    "iban": (
        *(
            "DE## #### #### #### #### ##",
            "FR#########################",
            "GB##BANK##############",
        ),
        "ES## #### #### #### #### ####",
    ),
    "ip": (
        "2001:db8:@@@@:@@@:@@@@:@@:@@@@:@@@@",
        "2001:db8::@@@@:@@@",
        "fe80::@@@@:@@@@:@@@@:@@@@",
    ),
    "email": ("kim## [at] example [dot] org", "lee.park(at)example.com"),
}

# These formats are PII only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {
    "phone": ("%#########", "%##-####", "%## ### ###", "0%##/#######", "%## ### ####"),
    "card": ("%### #### #### ####", "%###############"),
    "national_id": ("%########", "%## ## ####"),
    "birth_date": ("19##-0%-1#", "2#.0%.19##", "%/1#/200#", "1#/0%/##"),
}

NON_PII_FORMATS = (
    *("20##-0%-2#", "20##-0%-1# 1#:3#:0#", "1#:2#:4#"),
    *("%.##.#", "%.#.####", "19##-20##", "19## 20##"),
    *(
        "978-#-###-#####-#",
        "% ### ###",
        "##.###.###",
        "%#####.##",
        "%.#########",
        "17###########",
    ),
    *(
        "%######",
        "%###########",
        "# ## # ### ## #",
        "## ## ## ## ## ##",
        "(19##) ###-###",
    ),
    *("AB############", "10.####/#####", "##.#.#####.###", "%##/%###"),
)

PREFIXES = (
    "",
    "It was",
    "and then",
    "at",
    "Voici",
    "Es gab",
    "Hay",
    "The result:",
    "in room 12",
)
CONNECTORS = (" ", ": ", " is ", " number ", " no. ", " on ", " me at ")
SUFFIXES = (
    "",
    ".",
    " and so on.",
    ", as agreed",
    "\nThe next line",
    " ist bekannt.",
    " 24 hours",
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000
) -> DataFrame:
    """Generate sentences as ``text``, annotated with the ``spans`` of any PII they contain."""
    templates = [
        *(
            (kind, formats, PREFIXES, (" ",), SUFFIXES)
            for kind, formats in UNAMBIGUOUS_FORMATS.items()
        ),
        *(
            (kind, formats, CONTEXT_KEYWORDS[kind], CONNECTORS, SUFFIXES)
            for kind, formats in UNAMBIGUOUS_FORMATS.items()
        ),
        *(
            (kind, formats, CONTEXT_KEYWORDS[kind], CONNECTORS, SUFFIXES)
            for kind, formats in AMBIGUOUS_FORMATS.items()
        ),
    ]
    negative_formats = NON_PII_FORMATS + sum(AMBIGUOUS_FORMATS.values(), ())
    templates += 8 * [("", negative_formats, PREFIXES, (" ",), SUFFIXES)]
    templates += 3 * [
        (
            "",
            (*negative_formats, "%##-%##-####"),
            NON_PII_KEYWORDS,
            CONNECTORS,
            SUFFIXES,
        )
    ]
    templates += [
        ("", negative_formats, PREFIXES, (" ",), tuple(f" {unit}" for unit in UNITS))
    ]
    return _generate_sentences(spark.range(n_examples), templates)


def _generate_sentences(ids_df: DataFrame, templates: list[tuple]) -> DataFrame:
    """Generate one sentence per id.

    Samples a template, then one of its formats, prefixes, connectors and suffixes.
    """

    def random_choice(choices: Column, *salt: Column) -> Column:
        return choices[F.pmod(F.hash("id", *salt), F.size(choices))]

    def fill_placeholder(symbol: Column, i: Column) -> Column:
        alphabets = F.expr(
            "map('#', '0123456789', '%', '23456789', '@', '0123456789abcdef')"
        )
        return random_choice(
            F.split(F.coalesce(F.try_element_at(alphabets, symbol), symbol), ""), i
        )

    field_names = ("kind", "format", "lead", "joint", "ending")
    templates_json = json.dumps([[[kind], *rest] for kind, *rest in templates])
    template = random_choice(
        F.from_json(F.lit(templates_json), "array<array<array<string>>>")
    )
    sampled_df = ids_df.select(
        "id",
        *(
            random_choice(template[i], F.lit(name)).alias(name)
            for i, name in enumerate(field_names)
        ),
    )
    check_digit = F.pmod(
        -luhn_sum(extract_digits(F.translate("value", "?", "0"))), F.lit(10)
    ).cast("string")
    return (
        sampled_df.withColumn(
            "value",
            F.array_join(F.transform(F.split("format", ""), fill_placeholder), ""),
        )
        .withColumn("value", F.replace("value", F.lit("?"), check_digit))
        .withColumn("start", F.length(F.concat("lead", "joint")))
        .selectExpr(
            "concat(lead, joint, value, ending) AS text",
            "if(kind = '', array(), array(struct(kind, start, start + length(value) end))) spans",
        )
    )
