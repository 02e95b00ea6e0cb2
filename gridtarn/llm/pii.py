"""PII detection by bootstrapping context patterns, using only DataFrame operations.

The recognisers in ``identifiers`` are exact but cover only four formats. Their matches, plus any known values,
seed the search for other PII. Each identifier-like string is an instance, and its surrounding words form its
patterns. Scores propagate over the bipartite pattern-instance graph: a pattern is trusted for a kind of PII if most
of its instances have that kind. Its other instances then receive the same label, which can make further patterns
trusted. Every occurrence of a discovered value is marked.
"""

import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.columns import column
from gridtarn.llm.columns import PassthroughColumns, let, text_key, text_or_empty
from gridtarn.llm.identifiers import (
    RECOGNISERS,
    SPANS_SCHEMA,
    find_matches,
    find_identifier_spans,
    redacted,
)
from gridtarn.operators.joins import lookup_join
from gridtarn.sources.scratch import Snapshot, materialize, snapshot

log = logging.getLogger(__name__)

# A candidate identifier is either digit groups with separators, or a single token containing a digit or an @.
_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9._%+@-]"
_CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_PATTERN})"
    rf"(?:(?:\+|\((?=[0-9]{{1,5}}\)))?[0-9](?:[\x20().-]{{0,2}}[0-9]){{5,40}}+(?![._%+@-]*+[A-Za-z0-9])"
    rf"|(?=[A-Za-z._%+-]*+[0-9@]){_TOKEN_CHAR_PATTERN}{{5,}}[A-Za-z0-9])"
)
# Prefilter: every identifier contains at least one of these characters.
_IDENTIFIER_MARKER_PATTERN = "[0-9@]"
_CONTEXT_WORD_PATTERN = r"[\p{L}\p{N}]+"
_CONTEXT_WINDOW_CHARS = 48

# A pattern's confidence is this many standard errors below its precision, which discounts chance matches.
_WILSON_Z = 2.0


@dataclass(frozen=True)
class Findings:
    """The result of ``find_personal_data``.

    ``patterns(pattern, kind, confidence, instances)`` holds the trusted patterns, with ``_`` as the identifier
    placeholder. ``discovered(value, kind, confidence)`` holds the values identified only by those patterns or by
    ``known_values``.

    Only the spans of discovered values require a join. Recogniser spans are computed map-side, so they cause no
    shuffle regardless of their number.
    """

    documents: DataFrame
    text_column: str
    added_by_text: Snapshot
    patterns: DataFrame
    discovered: DataFrame

    def spans(self) -> DataFrame:
        """Return the documents with ``base_spans`` (recogniser matches) and ``spans`` (those plus discovered spans)."""
        passthrough = PassthroughColumns(self.documents)
        return passthrough.restore(
            self._with_spans(passthrough),
            base_spans=F.col("base_spans"),
            spans=F.col("spans"),
        )

    def redacted(self, length_column: str | None = None) -> DataFrame:
        """Return the documents with each span replaced by ``[KIND]``, updating ``length_column`` if given.

        Rows without spans, including those with null text, are unchanged.
        """
        passthrough = PassthroughColumns(self.documents)
        spans = F.col("spans")
        input_cols = {
            "text": column(self.text_column),
            **({"length": column(length_column)} if length_column else {}),
        }
        spans_df = self._with_spans(passthrough, **input_cols)
        updated_cols = {self.text_column: F.col("text")}
        if length_column:
            updated_cols[length_column] = F.when(
                F.size(spans) > 0, F.length("text")
            ).otherwise(F.col("length"))
        redacted_df = passthrough.restore(
            spans_df.withColumn("text", redacted(F.col("text"), spans)), **updated_cols
        )
        return redacted_df.select(*map(column, self.documents.columns))

    def _with_spans(
        self, passthrough: PassthroughColumns, **extra_cols: Column
    ) -> DataFrame:
        text = text_or_empty(self.text_column)
        base_spans = F.when(
            text.rlike(_IDENTIFIER_MARKER_PATTERN), find_identifier_spans(text)
        ).otherwise(F.array().cast(SPANS_SCHEMA))
        keyed_df = passthrough.beside(
            text_key=text_key(text), base_spans=base_spans, **extra_cols
        )
        return lookup_join(
            keyed_df, self.added_by_text, ["text_key"], "left"
        ).withColumn("spans", _merged_spans())


def find_personal_data(
    documents: DataFrame,
    known_values: DataFrame | None = None,
    *,
    min_confidence: float = 0.5,
    max_passes: int | None = None,
    text_column: str = "text",
) -> Findings:
    """Detect PII in each full text. ``known_values(value, kind)`` adds seeds, even for kinds with no recogniser.

    Iterates until a pass discovers no new values; ``min_confidence`` limits semantic drift from the seeds. Logs a
    warning if ``max_passes`` is reached before convergence. Null and empty texts have no spans. Each value counts
    once per pattern, so duplicate rows add no evidence. If several kinds tie for a value, the one whose name sorts
    last is chosen.
    """
    if not 0 < min_confidence < 1 or (max_passes is not None and max_passes < 1):
        raise ValueError(
            "the confidence must lie between 0 and 1, and there must be at least one pass"
        )
    text = F.col("text")
    texts = documents.select(text_or_empty(text_column).alias("text")).filter(
        text.rlike(_IDENTIFIER_MARKER_PATTERN)
    )
    mentions_by_text = texts.select(
        text_key(text).alias("text_key"),
        find_matches(text, _CANDIDATE_PATTERN, _build_mention).alias("mentions"),
    )
    mentions = materialize(mentions_by_text.dropDuplicates(["text_key"])).select(
        "text_key", F.inline("mentions")
    )
    seeds = mentions.filter(F.col("seed_kind").isNotNull()).select(
        "value", F.col("seed_kind").alias("kind")
    )
    if known_values is not None:
        seeds = seeds.union(known_values.select("value", "kind").dropna())
    graph = materialize(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    instances, patterns = _bootstrap(graph, seeds, min_confidence, max_passes)

    unrecognised_mentions = mentions.filter(F.col("seed_kind").isNull()).drop(
        "patterns"
    )
    discovered_mentions = materialize(
        lookup_join(unrecognised_mentions, instances, ["value"])
    )
    added_spans = discovered_mentions.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "end", "kind")).alias("added")
    )
    discovered_values = discovered_mentions.select(
        "value", "kind", "confidence"
    ).distinct()
    return Findings(
        documents, text_column, snapshot(added_spans), patterns, discovered_values
    )


def _build_mention(value: Column, end: Column, before: Column, after: Column) -> Column:
    """Build a mention struct with its offsets, value, recognised kind (if any) and context patterns."""

    def extract_words(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(_CONTEXT_WORD_PATTERN), 0)

    def build_patterns(left: Column, right: Column) -> Column:
        far_left = F.try_element_at(left, F.lit(-2))
        near_left = F.try_element_at(left, F.lit(-1))
        near_right = F.get(right, 0)
        far_right = F.get(right, 1)
        space = F.lit(" ")
        templates = [
            (near_left, F.lit(" _")),
            (far_left, space, near_left, F.lit(" _")),
            (near_left, F.lit(" _ "), near_right),
            (F.lit("_ "), near_right, space, far_right),
        ]
        return F.array_compact(
            F.array(*(F.concat(*template) for template in templates))
        )

    kinds = (
        F.when(
            value.rlike(rf"\A(?:{recogniser.pattern})\z") & recogniser.is_valid(value),
            kind,
        )
        for kind, recogniser in RECOGNISERS.items()
    )
    left = extract_words(F.right(before, F.lit(_CONTEXT_WINDOW_CHARS)))
    right = extract_words(F.left(after, F.lit(_CONTEXT_WINDOW_CHARS)))
    return F.struct(
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        value.alias("value"),
        F.coalesce(*kinds).alias("seed_kind"),
        let(
            left, lambda left: let(right, lambda right: build_patterns(left, right))
        ).alias("patterns"),
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, min_confidence: float, max_passes: int | None
) -> tuple[Snapshot, DataFrame]:
    """Propagate seed labels over ``graph(value, pattern)`` and return the labelled instances and trusted patterns."""
    instances = snapshot(
        _select_most_confident(seeds.withColumn("confidence", F.lit(1.0)))
    )
    for iteration in itertools.count(1):
        trusted_patterns = snapshot(
            _score_patterns(graph, instances).filter(
                F.col("confidence") >= min_confidence
            )
        )
        if not trusted_patterns.rows:
            break
        candidates = lookup_join(graph, trusted_patterns, ["pattern"]).select(
            "value", "kind", "confidence"
        )
        with instances as previous:
            instances = snapshot(
                _select_most_confident(previous.frame.union(candidates))
            )
        if instances.rows == previous.rows:
            break
        if iteration == max_passes:
            log.warning(
                "the search was still growing at max_passes=%s, so personal data may be missed",
                iteration,
            )
            break
    return instances, trusted_patterns.frame


def _score_patterns(graph: DataFrame, instances: Snapshot) -> DataFrame:
    """Compute the Wilson lower bound on each pattern's precision for each kind."""
    votes = (
        lookup_join(graph, instances, ["value"])
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("votes"))
    )
    degrees = graph.groupBy("pattern").agg(F.count("*").alias("instances"))
    hits = F.col("votes")
    total = F.col("instances")
    z_squared = _WILSON_Z**2
    margin = _WILSON_Z * F.sqrt(hits * (total - hits) / total + z_squared / 4)
    # Round so that floating-point summation order cannot affect the threshold comparison.
    confidence = F.round((hits + z_squared / 2 - margin) / (total + z_squared), 9)
    return votes.join(degrees, "pattern").select(
        "pattern", "kind", confidence.alias("confidence"), "instances"
    )


def _select_most_confident(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("value").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _merged_spans() -> Column:
    """Merge and deduplicate ``base_spans`` and ``added``, sorted by start, then by kind in ``RECOGNISERS`` order."""
    kinds = F.array(*map(F.lit, RECOGNISERS))

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.array_append(kinds, span.kind), span.kind)
        return F.struct(
            span.start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    merged = F.sort_array(F.transform(F.concat("base_spans", "added"), with_sort_key))[
        "span"
    ]
    deduplicated = let(
        merged,
        lambda spans: F.filter(
            spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1))
        ),
    )
    return F.coalesce(deduplicated, "base_spans")
