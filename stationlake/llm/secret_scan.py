"""Incremental secret scanning, with a result cache to avoid rescanning a blob with the same rule.

A blob is a text identified by its SHA-256 digest. A rule's version is the hash of its definition,
so new or modified rules run on all blobs, while unchanged rules run only on new blobs. The scan
uses only built-in Spark functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.corpus import prefix_scan, text_or_empty, replace_spans
from stationlake.llm.ledger import ResultCache, content_digest
from stationlake.operators.joins import lookup_join
from stationlake.storage.folders import checkpoint


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of a regex.

    ``pattern`` must not match the empty string. A match is reported only if its capture ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Credential assignments, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{4,}+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES

CACHE_SCHEMA = """digest binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: int, end: int>>"""


def _match_rule(text: Column, rule: SecretRule) -> Column:
    """Return an array of the rule's findings in ``text``.

    Spark does not return match offsets, so they are derived from a prefix sum of the gap and match
    lengths.
    """
    pattern = F.lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    match_lengths = get_lengths(F.regexp_extract_all(text, pattern, 0))
    offset_deltas = F.zip_with(
        get_lengths(F.split(text, pattern)),
        match_lengths,
        lambda gap, match: gap + match,
    )
    matches = F.arrays_zip(
        prefix_scan(offset_deltas).alias("end"),
        match_lengths.alias("length"),
        get_lengths(F.regexp_extract_all(text, pattern, rule.group)).alias(
            "group_length"
        ),
    )
    return F.transform(
        F.filter(matches, lambda match: match["group_length"] >= rule.min_length),
        lambda match: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (match["end"] - match["length"]).alias("start"),
            match["end"].alias("end"),
        ),
    )


def _scan_blobs(pending_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its pending rule ``versions`` and return the new cache rows."""
    text = F.col("text")
    findings_by_rule = [
        F.when(
            F.array_contains("versions", rule.version) & text.rlike(rule.pattern),
            _match_rule(text, rule),
        )
        for rule in rules
    ]
    findings = F.flatten(F.array_compact(F.array(*findings_by_rule))).alias("findings")
    return pending_df.select(
        "digest", F.col("versions").alias("rule_versions"), findings
    )


def _spans_by_blob(
    texts_df: DataFrame,
    digests_df: DataFrame,
    rules: Sequence[SecretRule],
    ledger_dir: str | None,
) -> DataFrame:
    """Update the cache and return ``digest`` and ``spans`` for each blob with findings."""
    if not rules:
        raise ValueError("at least one rule is needed")
    cache = ResultCache(texts_df.sparkSession, ledger_dir, CACHE_SCHEMA)
    versions = [rule.version for rule in rules]
    blobs_df = texts_df.select(
        content_digest(text_or_empty()).alias("digest"), text_or_empty()
    )
    cache.append(
        _scan_blobs(
            cache.pending(blobs_df, digests_df, versions, F.col("rule_versions")), rules
        )
    )

    rule_index = F.array_position(F.lit(versions), F.col("rule_version")).cast("int")
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.array_sort(F.collect_set(F.struct("start", rule_index.alias("rule"), "end"))),
        lambda span: F.struct(
            F.element_at(kinds, span["rule"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    current_findings_df = (
        cache.read().select("digest", F.inline("findings")).filter(rule_index > 0)
    )
    return current_findings_df.groupBy("digest").agg(spans.alias("spans"))


def find_secrets(
    history: DataFrame,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Scan every version of every path and return ``path_columns``, ``digest`` and ``spans``.

    ``path_columns`` identify where a text came from, such as a file and a revision. Each input row
    produces one output row, including duplicates and null paths. A span has ``kind``, ``start`` and
    an exclusive ``end`` in code points. Spans are sorted by start, then by rule order. A null or
    empty text yields an empty array. The cache in ``ledger_dir`` stores offsets, never the secrets.
    """
    path = F.struct(*path_columns).alias("path")
    paths_df = checkpoint(
        history.select(path, content_digest(text_or_empty()).alias("digest"))
    )
    spans_df = _spans_by_blob(history, paths_df, rules, ledger_dir)
    joined_df = lookup_join(paths_df, spans_df, ["digest"], "left")
    return joined_df.select(
        "path.*", "digest", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    ledger_dir: str | None = None,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``docs`` with ``placeholder`` and update ``n_chars`` if present.

    Rows without secrets are returned unchanged, including those with a null text or id.
    """
    keyed_df = docs.select(
        content_digest(text_or_empty()).alias("digest"), F.struct("*").alias("row")
    )
    joined_df = lookup_join(
        keyed_df, _spans_by_blob(docs, keyed_df, rules, ledger_dir), ["digest"], "left"
    )
    redacted_text = replace_spans(F.col("row.text"), F.col("spans"), placeholder)
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    output_row = F.when(F.isnull("spans"), F.col("row")).otherwise(redacted_row)
    return joined_df.withColumn("text", redacted_text).select(
        F.inline(F.array(output_row))
    )
