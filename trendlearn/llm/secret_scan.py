"""Incremental secret scanning with a blob ledger, using only built-in DataFrame functions.

Each version of a text is a blob keyed by its SHA-256. A persisted ledger records which rule
versions have run on which blobs, along with their findings. A scan processes only the pairs missing
from the ledger, then joins the findings back to every path containing the blob. Duplicates are
scanned once, unchanged history is skipped, and only new or edited rules run on known blobs.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlearn.llm.texts import null_to_empty
from trendlearn.operators.distribution import repartition_for_write
from trendlearn.sources.versioned import ChangeLog, VersionedTable
from trendlearn.workspace import eager_shuffle_cleanup, materialize

MASK = "[SECRET]"

_CHUNK_CHARACTERS = 256
_UPDATES_PER_MERGE = 32
_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "spans array<struct<rule_version: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: two Java regexes without capturing groups, and a minimum secret length.

    ``context`` followed by ``secret`` is matched left to right without overlap. Matches whose
    secret is shorter than ``min_length`` are then dropped. A finding spans only the secret, as
    redaction requires, or the full match if ``with_context`` is set.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    with_context: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition that changes whenever the rule does."""
        # Hash with_context only when it is set, so existing ledger entries remain valid.
        fields = astuple(self) if self.with_context else astuple(self)[:-1]
        return hashlib.sha256(repr(fields).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        secret=r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"[^\s/@]++(?=@)", context=r"://[^\s/:@]++:", min_length=6),
)


class SecretLedger:
    """A single-writer scan ledger stored at ``path``, with atomic updates.

    Methods accept any DataFrame with a ``text`` column, such as one row per path and commit.
    Null text is treated as the empty blob and has no findings. Texts are never truncated,
    duplicate rows each receive their findings, and empty input is a no-op.

    Updates periodically compact earlier entries, so reads open only a few directories
    regardless of the number of updates.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.table = VersionedTable(spark, path, _LEDGER_SCHEMA)
        self.rules = rules
        # Compaction keeps all entries: each covers previously unscanned (blob, rule version) pairs.
        self._log = ChangeLog(self.table, lambda entries: entries, _UPDATES_PER_MERGE)

    def update(
        self, documents: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        ``path_columns`` select one representative for each new blob, so a heavily duplicated blob
        does not become a hot key. These columns may contain nulls and duplicates.
        """
        hashed = documents.select(
            _content_hash(),
            F.xxhash64(*path_columns).alias("holder"),
            null_to_empty().alias("text"),
        )
        scanned = (
            self._log.before()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        missing_versions = F.array_except(
            self._by_rule("version"), F.coalesce("seen", F.array())
        )
        unscanned = (
            hashed.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
            .select("blob", "holder", missing_versions.alias("rule_versions"))
            .filter(F.size("rule_versions") > 0)
        )
        pending = materialize(
            repartition_for_write(unscanned, documents.count()), "unseen-blobs"
        )
        blob_count, pair_count = pending.agg(
            F.count("*"), F.sum(F.size("rule_versions"))
        ).first()
        if blob_count:
            entries = self._scan(hashed.join(pending, ["blob", "holder"]))
            with eager_shuffle_cleanup(self.table.spark):
                self._log.append(
                    repartition_for_write(entries, blob_count),
                    self.table.last_version() + 1,
                )
        return pair_count or 0

    def annotate(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``findings`` with each text's recorded findings for the current rules.

        Each finding has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Findings
        are sorted by start, then by rule order. All rows and other columns are preserved.
        """
        rule_pos = F.array_position(
            self._by_rule("version"), F.col("rule_version")
        ).cast("int")
        kind = F.element_at(self._by_rule("kind"), rule_pos).alias("kind")
        sortable = F.struct(
            "start", rule_pos, F.struct(kind, "start", "end").alias("finding")
        )
        entries = self._log.before()
        by_blob = (
            entries.select("blob", F.inline("spans"))
            .filter(rule_pos > 0)
            .groupBy("blob")
            .agg(F.sort_array(F.collect_set(sortable))["finding"].alias("findings"))
        )
        blob_findings = materialize(
            repartition_for_write(by_blob, entries.count()), "secret-findings"
        )
        # Keep the join key in a separate column so texts are shuffled only if the caller uses them.
        rows = documents.select(
            _content_hash(), F.struct(documents.drop("findings")["*"]).alias("row")
        )
        findings = F.coalesce("findings", F.array()).alias("findings")
        return rows.join(blob_findings, "blob", "left").select("row.*", findings)

    def _by_rule(self, attribute: str) -> Column:
        return F.lit([getattr(rule, attribute) for rule in self.rules])

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Build ledger entries, computing match end offsets as the running sum of ``step``."""
        end = F.sum("step").over(
            Window.partitionBy("blob", "rule_version").orderBy("number")
        )
        span = F.struct(
            "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
        )
        matches = F.concat(*map(_find_rule_matches, self.rules))
        return (
            blobs.select("blob", "rule_versions", F.inline_outer(matches))
            .distinct()
            .withColumn("end", end)
            .groupBy("blob", "rule_versions")
            .agg(F.collect_list(F.when(F.col("long_enough"), span)).alias("spans"))
        )


def redact_findings(text: Column, findings: Column, mask: str = MASK) -> Column:
    """Replace each contiguous span covered by findings with a single ``mask``, in linear time."""
    starts = F.sort_array(findings["start"])
    ends = F.sort_array(findings["end"])
    gaps = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("long")),
        F.array_append(starts, F.length(text).cast("long")),
        lambda begin, end: F.struct(
            begin.alias("begin"), (end - begin).alias("length")
        ),
    )
    # With starts and ends sorted independently, a gap is positive only where no finding covers it.
    uncovered = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i % F.size(findings) == 0)
    )

    # substring scans from the start of its input, so pass it only the chunks around each gap.
    def build_masked_text(chunks: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            begin = gap["begin"].cast("int")
            length = gap["length"].cast("int")
            first, count = (
                (value / _CHUNK_CHARACTERS).cast("int") for value in (begin, length)
            )
            enclosing_text = F.array_join(F.slice(chunks, first + 1, count + 2), "")
            return F.substring(enclosing_text, begin % _CHUNK_CHARACTERS + 1, length)

        return F.array_join(F.transform(uncovered, extract_gap_text), mask)

    # The single-element array makes Spark chunk the text once instead of once per gap.
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}"), 0)
    masked = F.transform(F.array(chunks), build_masked_text)[0]
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def _content_hash() -> Column:
    return F.unhex(F.sha2(null_to_empty(), 256)).alias("blob")


def _find_rule_matches(rule: Rule) -> Column:
    """Return a rule's matches if it is pending. ``step`` is the distance between match ends."""
    text = F.col("text")
    pattern = F.lit(f"(?:{rule.context})({rule.secret})")
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("secret"),
    )

    def measure_match(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("step"),
            F.length(segment["match" if rule.with_context else "secret"]).alias(
                "length"
            ),
            (F.length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        )

    should_scan = F.array_contains("rule_versions", rule.version) & F.regexp_like(
        text, pattern
    )
    return F.when(should_scan, F.transform(segments, measure_match)).otherwise(
        F.array()
    )
