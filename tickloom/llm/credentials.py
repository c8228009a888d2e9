"""Detect secrets by linking nearby parts of a credential.

A credential has up to three parts: an *identifier* for the account, a *secret* that authenticates
it, and an *endpoint* to connect to. Strong candidates have a distinctive format and are always
reported. Most candidates are weak: a user name, a host or a random-looking string is harmless
alone. A weak candidate is reported only if a complementary part occurs nearby in the same *scope*,
which is a paragraph or a section of a configuration file.

The texts are scanned once and are never shuffled. Only positions are materialized and joined, so no
secret is copied into scratch space.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import spans
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.expressions import let, prefix_scan
from tickloom.llm.steps import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for a credential part. Matches must also satisfy the ``check`` regex.

    ``clues`` is an optional substring prefilter: texts that contain none of them are skipped.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    check: str = ""
    clues: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")


def _build_setting_pattern(key_pattern: str) -> str:
    """Build a regex for a non-placeholder value assigned to a key matching ``key_pattern``."""
    return rf"""(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_PATTERN}[^\s"',;&<$%{{*][^\s"',;&]++"""


CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        check=rf"^[A-Za-z_]++{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True, clues=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    CredentialPattern(
        "account",
        IDENTIFIER,
        _build_setting_pattern(
            "user(?:_?name|_?id)?|login|uid|(?:client|app|key|account)_?s?id"
        ),
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        _build_setting_pattern("pass(?:word|wd|phrase)?|pwd|pin|key|auth|credentials?"),
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _build_setting_pattern("host(?:name)?|server|endpoint"),
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"""\b[a-z][a-z0-9+]{1,15}://(?![^\s/@]{1,321}@)[^\s"'<>]++""",
        clues=("://",),
    ),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        r"(?<=://)[^\s/:@]{1,64}(?=:[^\s/@]{1,256}@)",
        clues=("://",),
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]{1,256}(?=@)",
        clues=("://",),
    ),
    CredentialPattern(
        "url_host",
        ENDPOINT,
        r"(?<=@)(?<=://[^\s/@]{1,321}@)[A-Za-z0-9.-]++",
        clues=("://",),
    ),
)

KINDS = tuple(rule.kind for rule in CREDENTIAL_PATTERNS)
STRONG_KINDS = tuple(rule.kind for rule in CREDENTIAL_PATTERNS if rule.strong)

# A blank line, a dashed separator or a [section] header starts a new scope.
_SCOPE_BREAK = CredentialPattern(
    "scope", "", r"\n(?=[\x20\t\r]*+\n|---|\[[^\]\n]{1,80}\][\x20\r]*+\n)"
)


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return ``doc_id`` and the sorted ``spans`` of credential parts for each row.

    A span has ``kind``, ``start``, ``end``, ``role``, ``strong``, and ``linked_to``: the start of
    the nearest complementary part within ``reach`` code points, with ties going to the earlier one.
    ``linked_to`` is null only for an unlinked strong part. A secret complements an identifier or an
    endpoint, and vice versa; overlapping parts are never linked.

    Null or empty text yields no spans, and long text is not truncated. Rows are processed
    independently, even with null or duplicate IDs, and empty input gives empty output. Other
    columns are ignored.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    scanned_docs = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _candidates(text_or_empty()).alias("parts"),
        )
    )
    parts = scanned_docs.select("row", F.inline("parts"))
    span = F.struct("kind", "start", "end", "role", "strong", "linked_to")
    findings = (
        _link_nearby_parts(parts, reach)
        .filter("strong OR (linked_to IS NOT NULL AND NOT covered)")
        .groupBy("row")
        .agg(spans.sort_spans(F.collect_list(span), KINDS).alias("spans"))
    )
    return scanned_docs.join(findings, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to`` and ``covered`` (contained in a strong part) using a binned range join.

    Scopes are divided into bins of ``reach`` code points. Each part is assigned to the bins it
    overlaps and probes the bins within ``reach``, which bounds the join fan-out even in text dense
    with credentials. Each part also matches itself, so the inner join drops none.
    """

    def explode_bins(margin: int) -> DataFrame:
        bins = F.expr(
            f"sequence((start - {margin}) div {reach}, (end + {margin}) div {reach})"
        )
        return parts.withColumn("cell", F.explode(bins))

    gap = F.expr("greatest(other.start - own.end, own.start - other.end)")
    is_complement = (F.col("own.role") == SECRET) != (F.col("other.role") == SECRET)
    sort_key = F.when(
        is_complement & gap.between(0, reach), gap * 2**32 + F.col("other.start")
    )
    is_covered = F.expr(
        "other.strong AND other.start <= own.start AND own.end <= other.end"
    )
    return (
        explode_bins(reach)
        .alias("own")
        .join(explode_bins(0).alias("other"), ["row", "scope", "cell"])
        .groupBy("row", "own.kind", "own.start", "own.end", "own.role", "own.strong")
        .agg(
            (F.min(sort_key) % 2**32).cast("int").alias("linked_to"),
            F.max(is_covered).alias("covered"),
        )
    )


def _candidates(text: Column) -> Column:
    """Find all strong and weak candidates in a text, each tagged with its ``scope`` index."""

    def assign_scopes(matches: Column) -> Column:
        break_flags = F.transform(
            matches, lambda match: (match["kind"] == _SCOPE_BREAK.kind).cast("int")
        )
        scopes = let(break_flags, lambda flags: prefix_scan(flags, operator.add))
        with_scopes = F.zip_with(
            matches, scopes, lambda match, scope: match.withField("scope", scope)
        )
        return F.filter(with_scopes, lambda match: match["kind"] != _SCOPE_BREAK.kind)

    return let(
        F.concat(*(_find_pattern_spans(text, rule) for rule in CREDENTIAL_PATTERNS)),
        lambda parts: spans.spans_if(
            F.size(parts) > 0,
            let(
                F.sort_array(F.concat(parts, _find_pattern_spans(text, _SCOPE_BREAK))),
                assign_scopes,
            ),
        ),
    )


def _find_pattern_spans(text: Column, rule: CredentialPattern) -> Column:
    def to_span(match: Column) -> Column:
        metadata = {"kind": rule.kind, "role": rule.role, "strong": rule.strong}
        metadata_cols = (F.lit(value).alias(name) for name, value in metadata.items())
        return F.struct(
            match["start"].alias("start"), match["end"].alias("end"), *metadata_cols
        )

    matches = spans.matches(text, rule.pattern, rule.clues)
    if rule.check:
        matches = F.filter(matches, lambda match: match["value"].rlike(rule.check))
    return F.transform(matches, to_span)
