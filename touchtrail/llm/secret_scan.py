"""Incremental secret scanning over versioned texts, backed by a ledger of completed scans.

Every version of every path is content-addressed by its SHA-256, its *blob*. The ledger records
which rule versions each blob has been scanned with, and the findings. A run scans only the pairs
missing from the ledger, so unchanged files, duplicates and reverts cost one hash, and changing a
rule reruns only that rule. Findings are then joined back to every path and version with that blob.

The ledger stores positions, never the secrets. Only built-in Spark expressions are used.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from touchtrail.llm.columns import text_or_empty
from touchtrail.operators.skew import lookup_join
from touchtrail.sources.folders import list_committed_folders
from touchtrail.workspace import MaterializedResult, materialize_with_metrics, tabled

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)
# The carrier is part of the join key to avoid skew from blobs with many duplicates.
_BLOB_LOCATION_KEYS = ["blob", "carrier"]
_NEEDS_SCAN = "size(rule_versions) > 0"
# Bloom filters are broadcast. Past the size cap, extra false positives only increase the shuffle.
_BLOBS_PER_WORD = 6
_MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost, non-overlapping matches are secrets of the given ``kind``.

    The secret is the capturing ``group``, which must end the match. Secrets shorter than
    ``min_length`` are dropped. A finding spans the secret, or the whole match if ``spans_match`` is
    set. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes with any setting that affects the rule's findings."""
        definition = repr((self.pattern, self.group, self.min_length)).encode()
        if self.spans_match:
            definition += b" spans match"
        return f"{self.kind}@{hashlib.sha256(definition).hexdigest()[:12]}"


# Secrets detected by their context or character set.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        spans_match=True,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# Secrets detected by a published format.
FORMAT_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "url_password",
        r"://[^\s:/@]{1,64}:([^\s/@]{1,128})(?=@)",
        group=1,
        min_length=6,
    ),
)


def scan_secrets(
    versions: DataFrame,
    ledger: str,
    key_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    rules: Sequence[Rule] = (*GENERIC_RULES, *FORMAT_RULES),
) -> DataFrame:
    """Scan ``versions`` and return the ``key_columns``, ``blob`` and ``findings`` of each row.

    ``key_columns`` identify a version, e.g. path and revision. A finding has a ``start`` and an
    exclusive ``end`` in code points, a ``kind`` and a ``rule`` index; findings are sorted by start
    and rule. The ``ledger`` directory is created if missing and is append-only. Partial output from
    an interrupted run is ignored, and concurrent runs do not produce duplicate findings.

    A null text is treated as the empty blob, which has no findings. Keys may be null or duplicated,
    other columns are ignored, and empty input gives empty output.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and none twice")
    spark = versions.sparkSession
    texts = versions.select(struct(*key_columns), text_or_empty(text_column)).toDF(
        "key", "text"
    )
    texts = texts.withColumn("blob", unhex(sha2("text", 256)))
    manifest = tabled(texts.drop("text"))

    plan_df = _plan_scans(manifest, read_ledger(spark, ledger), rules)
    plan = materialize_with_metrics(plan_df, tabled, unseen=count_if(expr(_NEEDS_SCAN)))
    if plan.totals["unseen"]:
        pending = plan.rows.filter(_NEEDS_SCAN).select("blob", "rule_versions")
        entries = pending.join(
            _scan(_get_pending_texts(texts, plan), rules), "blob", "left"
        )
        entries.write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")

    with_findings = lookup_join(
        manifest,
        _get_current_findings(read_ledger(spark, ledger), rules),
        ["blob"],
        "left",
    )
    return with_findings.select(
        *(col("key")[name].alias(name) for name in key_columns),
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read one row per blob and committed run, with its ``rule_versions`` and any ``findings``."""
    run_paths = [
        f"{ledger}/{run}" for run in sorted(list_committed_folders(spark, ledger))
    ]
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*run_paths)


def _plan_scans(
    manifest: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob's number of ``copies``, ``carrier`` and pending ``rule_versions``.

    The carrier is the key hash of the representative row from which the blob's text is read.
    """
    blobs = manifest.groupBy("blob").agg(
        count("*").alias("copies"), F.min(xxhash64("key")).alias("carrier")
    )
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("done")
    )
    pending = array_except(
        lit([rule.version for rule in rules]), coalesce("done", array())
    )
    return (
        blobs.join(scanned, "blob", "left")
        .withColumn("rule_versions", pending)
        .drop("done")
    )


def _get_pending_texts(texts: DataFrame, plan: MaterializedResult) -> DataFrame:
    """Return the ``text`` and pending ``rule_versions`` of every ``blob`` that needs scanning.

    Most blobs occur once and share the same pending rules: all rules on a first run, one after it
    changes, and otherwise none. Texts ruled out by a Bloom filter of the exceptions get this common
    rule set without a shuffle. Of the rest, only those that may be pending are shuffled for a join.
    """
    is_unique = col("copies") == 1
    rule_set_counts = plan.rows.groupBy("rule_versions").agg(
        count_if(is_unique).alias("blobs")
    )
    most_common = rule_set_counts.orderBy(desc("blobs"), "rule_versions").first()
    pending = plan.rows.filter(_NEEDS_SCAN)

    def join_pending_rules(df: DataFrame) -> DataFrame:
        with_carrier = df.withColumn("carrier", xxhash64("key"))
        candidates, _ = _split_by_bloom_filter(
            with_carrier, pending.select(*_BLOB_LOCATION_KEYS), plan.totals["unseen"]
        )
        return candidates.join(pending, _BLOB_LOCATION_KEYS).select(
            "blob", "text", "rule_versions"
        )

    if not most_common.rule_versions:
        return join_pending_rules(texts)
    common_rules = lit(most_common.rule_versions)
    exceptions = plan.rows.filter(~is_unique | (col("rule_versions") != common_rules))
    possible_exceptions, common_texts = _split_by_bloom_filter(
        texts, exceptions.select("blob"), plan.row_count - most_common.blobs
    )
    return join_pending_rules(possible_exceptions).union(
        common_texts.select("blob", "text", common_rules)
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on the columns of ``keys``.

    The Bloom filter is built as a small broadcast table, so ``rows`` is not shuffled.
    """
    num_words = min(num_keys // _BLOBS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(xxhash64(*keys.columns), lit(num_words))
    hash_sql = f"hash({', '.join(keys.columns)})"
    mask = expr(" | ".join(f"shiftleft(1L, {hash_sql} >> {n})" for n in (0, 8, 16)))
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    # Avoid a semi join: Spark would push it below the text hashing and recompute the hashes.
    joined = rows.join(broadcast(bloom_filter), word_index == col("word"), "left")
    might_contain = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_contain).select(*rows.columns), joined.filter(
        ~might_contain
    ).select(*rows.columns)


def _scan(due: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``findings`` per blob, omitting blobs that have none.

    Spark returns regex matches and the text between them, but not their offsets. A running sum of
    those lengths recovers the offsets in time linear in the text length.
    """
    lengths = due.select(
        "blob", inline(array_compact(array(*map(_match_lengths, rules))))
    )
    matches = lengths.select(
        "blob",
        "rule_version",
        "min_length",
        "spans_match",
        posexplode(arrays_zip("gap", "whole", "secret")).alias("number", "lengths"),
    )
    # Deduplicate, because duplicate input rows supply the same blob more than once.
    distinct_matches = matches.filter(isnotnull("lengths.whole")).distinct()
    window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end = F.sum(col("lengths.gap") + col("lengths.whole")).over(window)
    span_length = when(col("spans_match"), col("lengths.whole"))
    start = (col("end") - span_length.otherwise(col("lengths.secret"))).alias("start")
    return (
        distinct_matches.repartition("blob")
        .withColumn("end", end)
        .filter(col("lengths.secret") >= col("min_length"))
        .groupBy("blob")
        .agg(collect_list(struct("rule_version", start, "end")).alias("findings"))
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of a rule's matches, secrets and preceding gaps, if it is pending."""
    pattern = lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: length(part))

    match_info = struct(
        lit(rule.version).alias("rule_version"),
        lit(rule.min_length).alias("min_length"),
        lit(rule.spans_match).alias("spans_match"),
        get_lengths(split("text", pattern)).alias("gap"),
        get_lengths(regexp_extract_all("text", pattern, 0)).alias("whole"),
        get_lengths(regexp_extract_all("text", pattern, rule.group)).alias("secret"),
    )
    return when(
        array_contains("rule_versions", rule.version) & rlike("text", pattern),
        match_info,
    )


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's findings for the current rule versions."""
    rule_index = (
        array_position(lit([rule.version for rule in rules]), col("rule_version")) - 1
    )
    exploded = ledger.select("blob", inline("findings")).withColumn(
        "rule", rule_index.cast("int")
    )
    kind = get(lit([rule.kind for rule in rules]), "rule").alias("kind")
    findings = sort_array(collect_set(struct("start", "rule", "end", kind)))
    return exploded.filter("rule >= 0").groupBy("blob").agg(findings.alias("findings"))
