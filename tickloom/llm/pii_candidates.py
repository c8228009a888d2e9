"""PII candidate generation (rule-based and high-recall patterns) and feature extraction."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm import spans


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex ``pattern`` for one PII kind, with an optional validator ``valid``.

    As a prefilter, the text must contain one of the ``clues`` substrings, or a digit if no clues
    are given.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    clues: tuple[str, ...] = ()


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum: double every second digit from the right, subtracting 9 if above 9."""
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    reduced = F.transform(weighted, lambda n: F.when(n > 9, n - 9).otherwise(n))
    return F.aggregate(reduced, F.lit(0), lambda total, n: total + n)


def _is_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_sum(extract_digits(value)) % 10 == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(
        r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}"
    )


# Formats that are PII regardless of context. The lookbehinds and possessive quantifiers do not
# change the matches; they avoid quadratic time or deep recursion on long runs of letters or digits.
RULE_BASED_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clues=("@",),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(10, 15),
        clues=("+",),
    ),
)

_FIRST_DIGIT = r"[0-9](?<![0-9]{2})"

# High-recall patterns. Their matches overlap and include many false positives.
MODEL_SCORED_GENERATORS = (
    CandidateGenerator(
        "phone", r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "card",
        _FIRST_DIGIT
        + r"[0-9]{3}([\x20.-]?)(?:[0-9]{4}\1[0-9]{4}|[0-9]{6})\1[0-9]{1,7}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", _FIRST_DIGIT + r"[0-9]{2}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "birth_date", _FIRST_DIGIT + r"[0-9]{0,3}([./-])[0-9]{1,2}\1[0-9]{1,4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
        clues=(":",),
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++\x20?[\[(]at[\])]\x20?[a-z0-9-]++"
        r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]++)++",
        clues=("[at]", "(at)", "[AT]", "(AT)"),
    ),
)

RULE_BASED_KINDS = tuple(generator.kind for generator in RULE_BASED_GENERATORS)
KINDS = tuple(
    dict.fromkeys(
        generator.kind for generator in RULE_BASED_GENERATORS + MODEL_SCORED_GENERATORS
    )
)

# English, French, German and Spanish keywords that typically precede each PII kind.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "client", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "carte",
        "karte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
    "national_id": (
        "ssn",
        "social security",
        "tax id",
        "passport",
        "steuernummer",
        "dni",
    ),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "naissance",
        "geboren",
        "nacimiento",
    ),
    "iban": ("iban", "account", "transfer", "compte", "konto", "cuenta"),
}

# Preceding keywords and trailing units that indicate a number is not PII.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "version",
        "build",
        "serial",
        "ticket",
        "tracking",
        "total",
    ),
    *("published", "updated", "page", "commande", "rechnung", "pedido"),
)
UNITS = (
    "usd",
    "eur",
    "dollars",
    "euros",
    "km",
    "kg",
    "bytes",
    "views",
    "people",
    "units",
)


def generate_candidates(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return the matches of all ``generators``, each tagged with its ``kind``."""

    def find_matches(generator: CandidateGenerator) -> Column:
        matches = spans.matches(text, generator.pattern, generator.clues)
        if generator.valid:
            matches = F.filter(matches, lambda match: generator.valid(match["value"]))
        return F.transform(
            matches, lambda match: match.withField("kind", F.lit(generator.kind))
        )

    numeric_matches = F.concat(
        *(find_matches(generator) for generator in generators if not generator.clues)
    )
    return F.concat(
        spans.spans_if(text.rlike("[0-9]"), numeric_matches),
        *(find_matches(generator) for generator in generators if generator.clues),
    )


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of integers from 0 to 64."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def first_match_length(pattern: str) -> Column:
        return F.length(F.regexp_extract(value, pattern, 0))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b[^0-9\n]{{0,20}}$")

    format_features = [
        *(kind == name for name in KINDS),
        *map(
            count_matches,
            ("[0-9]", "[A-Za-z]", "[A-Za-z0-9]+", r"\.", "-", " ", "/", ":", "::"),
        ),
        *map(first_match_length, ("[0-9]+", "[0-9]*+$")),
        value.rlike(r"^\+"),
        value.rlike(r"\([0-9]+\)"),
        value.rlike("^[^0-9]*0"),
        value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        _is_card_number(value),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        after.rlike(rf"(?iU)^\x20?(?:{'|'.join(UNITS)})\b"),
        before.rlike(r"[\p{L}#$/_=-]\z|[0-9][\x20.,:-]\z"),
        after.rlike(r"^[\p{L}%_]|^[\x20.,:/-][0-9]"),
    ]
    return F.array(
        *(
            F.least(feature.cast("int"), F.lit(64))
            for feature in format_features + context_features
        )
    )
