"""Incremental credential scanning across all versions of all files.

Texts are content-addressed blobs. A ledger records which rule versions each blob has been scanned
with, along with the findings. Each run scans only the (blob, rule version) pairs missing from the
ledger, then joins the findings back to every row containing the blob. The ledger stores positions
only, never the secrets themselves. The implementation uses only built-in Spark functions.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.content_store import (
    ContentStore,
    with_content_digest,
    distinct_contents,
    fetch_texts,
)
from footfall.llm.corpus import ScratchSpace, text_or_empty
from footfall.operators.skew import skew_join, so_far

LEDGER_SCHEMA = "digest binary, rules array<long>, findings array<struct<rule: long, start: long, end: long>>"

_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, using leftmost, non-overlapping Java regex matches.

    The secret is capture group ``group``, which must end where the match ends. Matches whose secret
    is shorter than ``min_length`` are dropped. The reported span covers the secret, or the full
    match if ``whole`` is set. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole: bool = False

    @property
    def version(self) -> int:
        """A 64-bit hash of the rule definition, which changes whenever the rule does."""
        definition = repr(
            (self.kind, self.pattern, self.group, self.min_length)
        ).encode()
        definition += b" whole" if self.whole else b""
        return int.from_bytes(hashlib.sha256(definition).digest()[:8], signed=True)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w+/=\s]+-----END [A-Z ]+-----",
    ),
    Rule("web_token", r"eyJh[\w-]{8,512}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"Bearer +([\w.~+/-]{20,}=*)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    id_cols: Sequence[str] = ("doc_id",),
    column: str = "secrets",
) -> DataFrame:
    """Add an array column named ``column`` with the secrets found in each row's ``text``.

    ``id_cols`` are the columns that identify a file version, such as a path and a revision. Each
    secret has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets.
    Secrets are sorted by start, then by the order of ``rules``; different kinds may overlap.

    Every row is returned, including duplicates and rows with null ids. Null and empty texts get an
    empty array, and long texts are scanned in full. Other columns are preserved, except that an
    existing ``column`` is replaced. Empty input returns no rows.
    """
    spark = documents.sparkSession
    ledger = ContentStore(spark, ledger_path, LEDGER_SCHEMA)
    rule_versions = array(*[_version_literal(rule) for rule in rules])
    blobs = documents.select(
        xxhash64(*id_cols).alias("row"), text_or_empty().alias("text")
    )
    blobs = with_content_digest(blobs, "row")
    with ScratchSpace(spark) as scratch:
        applied_rules = (
            ledger.read()
            .groupBy("digest")
            .agg(_collect_flattened("rules").alias("applied"))
        )
        pending_rules = coalesce(array_except(rule_versions, "applied"), rule_versions)
        pending_blobs = (
            distinct_contents(blobs)
            .join(applied_rules, "digest", "left")
            .select("digest", "holder", pending_rules.alias("rules"))
            .filter(size("rules") > 0)
        )
        ledger.append(_scan(fetch_texts(blobs, pending_blobs, scratch), rules))

    findings = ledger.read().filter(size("findings") > 0)
    findings = findings.groupBy("digest").agg(
        _label_findings(_collect_flattened("findings"), rules).alias("secrets")
    )
    findings = ScratchSpace(spark).lookup(findings, 32 + 64 * size("secrets"))
    rows = documents.drop(column).select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    rows = with_content_digest(rows).select("row", "digest")
    secrets = coalesce("secrets", array().cast(_SECRETS_TYPE))
    return skew_join(rows, findings, ["digest"], "left").select(
        "row.*", secrets.alias(column)
    )


def redact_secrets(
    documents: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "<REDACTED>",
    recompute: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in ``documents`` with ``placeholder``.

    For redacted rows, the columns named in ``recompute`` are recomputed from the new text. All
    other rows and columns are unchanged, including nulls.
    """
    column = "_" + max(documents.columns, key=len)
    df = find_secrets(documents, ledger_path, rules, column=column)
    has_secrets = size(column) > 0
    dtypes = dict(documents.dtypes)
    redacted = _redact_text(col("text"), col(column), placeholder)
    df = df.withColumn("text", when(has_secrets, redacted).otherwise(col("text")))
    for name in dtypes.keys() & (recompute or {}).keys():
        derived = recompute[name](col("text")).cast(dtypes[name])
        df = df.withColumn(name, when(has_secrets, derived).otherwise(col(name)))
    return df.drop(column)


def _redact_text(text: Column, secrets: Column, placeholder: str) -> Column:
    def extract_gaps(parts: Column) -> Column:
        # With starts and ends sorted independently, the text between an end and the next start
        # contains no secrets.
        gaps = F.filter(
            arrays_zip(parts["ends"].alias("start"), parts["starts"].alias("end")),
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(secrets)),
        )
        return transform(
            gaps,
            lambda gap: array_join(
                F.slice(
                    parts["characters"], gap["start"] + 1, gap["end"] - gap["start"]
                ),
                "",
            ),
        )

    parts = struct(
        regexp_extract_all(text, lit("(?s)."), 0).alias("characters"),
        array_prepend(sort_array(secrets["end"]).cast("array<int>"), 0).alias("ends"),
        array_append(secrets["start"].cast("array<int>"), length(text)).alias("starts"),
    )
    # Wrap the struct in a one-element array so it is evaluated once instead of once per secret.
    return array_join(transform(array(parts), extract_gaps)[0], placeholder)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` with its pending ``rules`` and return the new ledger rows.

    Spark does not report match positions, so they are computed as a running total of the lengths
    of the matches and the gaps before them.
    """
    matches = flatten(array_compact(array(*[_find_matches(rule) for rule in rules])))
    end = F.sum("advance").over(
        so_far(Window.partitionBy("digest", "rule").orderBy("number"))
    )
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return (
        blobs.select("digest", "rules", matches.alias("matches"))
        .distinct()
        .select("digest", "rules", posexplode_outer("matches").alias("number", "match"))
        .select("digest", "rules", "number", "match.*")
        .repartition("digest")
        .withColumn("end", end)
        .groupBy("digest", "rules")
        .agg(collect_list(when(col("counts"), finding)).alias("findings"))
    )


def _find_matches(rule: Rule) -> Column:
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    matches = transform(
        F.filter(parts, lambda part: part["match"].isNotNull()),
        lambda part: struct(
            _version_literal(rule).alias("rule"),
            (length(part["gap"]) + length(part["match"])).alias("advance"),
            length(part["match" if rule.whole else "secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
    return when(
        array_contains("rules", _version_literal(rule)) & text.rlike(rule.pattern),
        matches,
    )


def _label_findings(findings: Column, rules: Sequence[Rule]) -> Column:
    """Filter ``findings`` to the current rules, sort them and label each with its kind."""
    rule_versions = array(*[_version_literal(rule) for rule in rules])
    kinds = lit([rule.kind for rule in rules])
    ranked = transform(
        F.filter(
            findings, lambda finding: array_contains(rule_versions, finding["rule"])
        ),
        lambda finding: struct(
            finding["start"].alias("start"),
            array_position(rule_versions, finding["rule"]).cast("int").alias("rank"),
            finding["end"].alias("end"),
        ),
    )
    return transform(
        sort_array(ranked),
        lambda finding: struct(
            element_at(kinds, finding["rank"]), finding["start"], finding["end"]
        ),
    ).cast(_SECRETS_TYPE)


def _version_literal(rule: Rule) -> Column:
    return lit(rule.version).cast("long")


def _collect_flattened(column: str) -> Column:
    """Merge and deduplicate an array column across a blob's ledger rows (one per rule change)."""
    return array_distinct(flatten(collect_list(column)))
