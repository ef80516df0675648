"""Detect credentials and use owner counts to separate potentially live secrets from examples.

A real credential appears under a single owner, in any number of repositories. A value shared by
many owners was copied from documentation or a test. The scanner therefore counts the distinct
repositories and owners of each candidate hash across the corpus. This also makes low-precision
patterns usable, since their matches are reported only if they look live and are not widely copied.

The scan uses only built-in Spark functions. Texts are read once and never shuffled, and candidate
values are stored only as SHA-256 hashes.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nosomine.llm.frames import join_salted, store, sanitize_text


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping, non-empty matches of a Java regex.

    Attributes:
        min_length: Minimum value length in characters. Matches with shorter values are dropped.
        group: The capture group containing the value. It must end where the match ends.
        requires: A pattern the value must contain for the match to be kept.
        is_certain: Whether matches are reported regardless of their verdict.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    requires: str = ""
    is_certain: bool = True


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Requires mixed case and at least three separate digit sequences, which is rare in identifiers.
_MIXED_CHARACTERS_PATTERN = r"\A(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]*+[0-9]++){3}"

RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 6, group=2),
    Rule("access", "AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
    Rule("url", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", 6, group=1, is_certain=False),
    Rule(
        "bearer", r"Bearer\x20++([A-Za-z0-9+/_.~=-]++)", 16, group=1, is_certain=False
    ),
    Rule(
        "random",
        "[A-Za-z0-9+/_-]{24,}={0,2}",
        24,
        requires=_MIXED_CHARACTERS_PATTERN,
        is_certain=False,
    ),
)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|1234567|(.)\1{6}"
)


class Scan(NamedTuple):
    """The results of a secret scan.

    Attributes:
        documents: Every input row without its text column, plus a ``secrets`` array sorted by
            start offset, then rule. Each secret has ``kind``, the ``start`` and ``end`` of the
            full match (zero-based code points, end exclusive), the ``value_start`` offset where
            masking should begin, ``is_certain``, and the matching columns from ``values``.
        values: One row per distinct candidate, with ``value_sha256``, ``n_repositories``,
            ``n_owners`` and ``verdict``.
    """

    documents: DataFrame
    values: DataFrame


@dataclass(frozen=True)
class SecretScanner:
    """Finds candidate secrets using ``rules`` and assigns each value the first matching verdict.

    * ``example``: has at least ``many_owners`` owners, or multiple owners and at least
      ``many_repositories`` repositories.
    * ``placeholder``: matches a placeholder pattern, has few distinct characters, or lacks a
      letter or a digit.
    * ``shared``: looks live but has multiple owners, for example after a fork or a leak.
    * ``live``: looks live and has a single owner.

    Matches of rules with ``is_certain=False`` are reported only if they are shared or live and
    are not contained in another reported span.
    """

    rules: tuple[Rule, ...] = RULES
    many_owners: int = 3
    many_repositories: int = 10

    def scan(
        self,
        documents: DataFrame,
        owner_column: str = "owner",
        repository_column: str = "repository",
        text_column: str = "text",
    ) -> Scan:
        """Scan full texts for secrets, in time linear in text length and candidate count.

        Null or empty texts have no secrets. Null owners count as one owner, and an owner's null
        repositories count as one repository. Duplicate rows are preserved with identical secrets
        and do not increase owner or repository counts. Spans with the same start offset are sorted
        by rule. An existing ``secrets`` column is overwritten; no other column names can collide.
        Empty input returns empty results.
        """
        passthrough_struct = F.struct("*").dropFields(text_column)
        df = documents.select(
            passthrough_struct,
            owner_column,
            repository_column,
            sanitize_text(text_column),
        )
        rule_matches = [
            _find_rule_matches(F.col("text"), rule_index, rule)
            for rule_index, rule in enumerate(self.rules)
        ]
        # Materialize so the generated row ids stay stable if a downstream task is retried.
        scanned_df = store(
            df.toDF("row", "owner", "repository", "text")
            .select(
                "row", "owner", "repository", F.concat(*rule_matches).alias("matches")
            )
            .withColumn("serial", F.monotonically_increasing_id())
        )
        matches = scanned_df.select(
            "serial", "owner", "repository", F.inline("matches")
        )
        verdicts = store(self._judge(matches.filter("value_sha256 IS NOT NULL")))
        match_positions = matches.drop("owner", "repository", "looks_live")
        classified_matches = join_salted(
            match_positions, verdicts, "value_sha256", salt="serial", how="left"
        )
        df = (
            scanned_df.filter("size(matches) > 0")
            .join(_collect_secrets(classified_matches), "serial", "left")
            .unionByName(
                scanned_df.filter("size(matches) = 0"), allowMissingColumns=True
            )
        )
        row = F.col("row").withField("secrets", F.coalesce("secrets", F.array()))
        return Scan(df.select(row.alias("row")).select("row.*"), verdicts)

    def _judge(self, candidates: DataFrame) -> DataFrame:
        """Classify each value, counting in stages to pre-aggregate hot keys before each shuffle."""
        is_example = (
            f"n_owners >= {self.many_owners}"
            f" OR n_owners > 1 AND n_repositories >= {self.many_repositories}"
        )
        value_columns = "value_sha256", "looks_live"
        return (
            candidates.select(*value_columns, "owner", "repository")
            .distinct()
            .groupBy(*value_columns, "owner")
            .count()
            .groupBy(*value_columns)
            .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
            .selectExpr(
                "* EXCEPT (looks_live)",
                f"""CASE WHEN {is_example} THEN 'example'
                         WHEN NOT looks_live THEN 'placeholder'
                         WHEN n_owners > 1 THEN 'shared'
                         ELSE 'live'
                    END AS verdict""",
            )
        )


def _find_rule_matches(text: Column, rule_index: int, rule: Rule) -> Column:
    """Return a rule's matches. Rejected matches are kept with a null hash to preserve offsets.

    Spark does not return match offsets, so each match records the length of the ``gap`` before it.
    """
    full_matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    values = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    gaps = F.split(text, rule.pattern)
    segments = F.arrays_zip(
        full_matches.alias("match"), values.alias("value"), gaps.alias("gap")
    )

    def build_match_struct(segment: Column, match_index: Column) -> Column:
        value = segment["value"]
        is_candidate = (F.length(value) >= rule.min_length) & value.rlike(rule.requires)
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.is_certain).alias("is_certain"),
            match_index.alias("place"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            F.length(value).alias("value_length"),
            F.when(is_candidate, F.sha2(value, 256)).alias("value_sha256"),
            _is_likely_real_secret(value).alias("looks_live"),
        )

    match_structs = F.transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )
    return F.when(text.rlike(rule.pattern), match_structs).otherwise(F.array())


def _is_likely_real_secret(value: Column) -> Column:
    n_distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    has_diverse_chars = n_distinct_chars >= F.least(F.length(value) / 2, F.lit(8))
    return (
        has_diverse_chars
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _collect_secrets(classified_matches: DataFrame) -> DataFrame:
    """Collect the reported ``secrets`` for each ``serial``, using a single shuffle by document."""
    rule_window = Window.partitionBy("serial", "rule").orderBy("place")
    span_window = Window.partitionBy("serial").orderBy("start", F.desc("end"), "rule")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_columns = (
        "kind",
        "start",
        "end",
        F.expr("end - value_length AS value_start"),
        "is_certain",
    )
    secret = F.struct(
        *match_columns, "value_sha256", "n_repositories", "n_owners", "verdict"
    )
    sorted_secrets = F.sort_array(
        F.collect_list(F.struct("start", "rule", secret.alias("secret")))
    )
    return (
        classified_matches.repartition("serial")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(rule_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("verdict IN ('live', 'shared') OR is_certain AND verdict IS NOT NULL")
        .withColumn("reached", F.coalesce(max_previous_end, F.lit(0)))
        .filter("is_certain OR end > reached")
        .groupBy("serial")
        .agg(sorted_secrets["secret"].alias("secrets"))
    )
