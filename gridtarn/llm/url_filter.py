"""Filter pages by URL against allowlists and blocklists of any size, without a shuffle.

Rules are indexed in a ``DigestArray``. Matching takes two lookups: the URL's host and parent domains give the
path lengths of their rules, then only the URL's path prefixes of those lengths are looked up.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtarn.llm.columns import PassthroughColumns, ascii_lower, text_or_empty
from gridtarn.llm.digest_array import DigestArray
from gridtarn.sources.scratch import snapshot

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Suffix of the key that stores a host's path lengths. It cannot occur in a host or path.
_LENGTHS_KEY = "?"


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlFilter:
    """Matches URLs to rules by host (including subdomains) and path prefix.

    The longest matching rule takes precedence, with ties broken by the longer host.
    """

    index: DigestArray
    most_labels: int

    @classmethod
    def of(cls, rules: DataFrame, **limits: int) -> "UrlFilter":
        """Build a filter from ``rules(host, path, verdict)``, passing ``limits`` to ``DigestArray.build``.

        Rules without a host are ignored, and a null path matches every path. If duplicate rules conflict, block
        takes precedence. Raises ``ValueError`` for an unknown verdict or a malformed host or path.
        """
        host = F.col("host")
        path = F.col("path")
        verdict = F.col("verdict")
        normalized_df = rules.select(
            ascii_lower(host).alias("host"), text_or_empty(path).alias("path"), verdict
        ).filter(host != "")
        is_valid = (
            verdict.isin(*VERDICTS)
            & ~host.rlike("[/?#]")
            & path.rlike(r"\A(/[^?#]*)?\z")
        )
        metrics = {
            "sound": F.count_if(is_valid),
            "labels": F.max(F.size(F.split(host, r"\."))),
        }
        with snapshot(normalized_df, **metrics) as rules_snapshot:
            if rules_snapshot.metrics["sound"] != rules_snapshot.rows:
                raise ValueError(
                    "a rule needs a bare host, a path that starts with /, and the verdict allow or block"
                )
            verdicts_df = rules_snapshot.frame.groupBy(F.concat(host, path)).agg(
                F.max(verdict)
            )
            path_lengths = F.array_join(
                F.collect_set(F.octet_length(path).cast("string")), ","
            )
            path_lengths_df = rules_snapshot.frame.groupBy(
                F.concat(host, F.lit(_LENGTHS_KEY))
            ).agg(path_lengths)
            index = DigestArray.build(
                verdicts_df.union(path_lengths_df).toDF("key", "value"), **limits
            )
        return cls(index, rules_snapshot.metrics["labels"] or 1)

    def judge(
        self, pages: DataFrame, *, default: str = "allow", url_column: str = "url"
    ) -> DataFrame:
        """Add ``host``, ``path``, the best matching ``rule`` (or null) and its ``verdict`` (or ``default``).

        Rows are evaluated independently. A URL that is null or has no ``://`` matches no rule. Existing columns
        with these names are overwritten.
        """
        if default not in VERDICTS:
            raise ValueError(f"the default verdict must be one of {VERDICTS}")

        @F.arrow_udf("rule binary, verdict binary")
        def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return self._best_rules(hosts.cast(pa.binary()), paths.cast(pa.binary()))

        passthrough = PassthroughColumns(pages)
        parsed_df = passthrough.beside(
            host=url_host(url_column), path=url_path(url_column)
        )
        return passthrough.restore(
            parsed_df.withColumn("best", find_best_rule("host", "path")),
            host=F.col("host"),
            path=F.col("path"),
            rule=F.col("best.rule").cast("string"),
            verdict=F.coalesce(F.col("best.verdict").cast("string"), F.lit(default)),
        )

    def _best_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.StructArray:
        row_indices, domains = self._domains(hosts)
        domain_matches, path_lengths = self.index.find(
            pc.binary_join_element_wise(domains, _LENGTHS_KEY.encode(), b"")
        )
        row_indices, domains = (
            row_indices[domain_matches],
            domains.take(domain_matches).to_pylist(),
        )
        candidates = [
            (row_index, len(domain), domain + path[:length])
            for row_index, domain, path, lengths_csv in zip(
                row_indices,
                domains,
                paths.take(row_indices).to_pylist(),
                path_lengths.to_pylist(),
            )
            for length in map(int, lengths_csv.split(b","))
            if length <= len(path)
        ]
        row_indices, host_lengths = (
            np.array([candidate[:2] for candidate in candidates], np.int64)
            .reshape(-1, 2)
            .T
        )
        keys = pa.array([candidate[2] for candidate in candidates], pa.binary())
        rule_matches, verdicts = self.index.find(keys)
        rules = keys.take(rule_matches)

        priority_order = np.lexsort(
            (-host_lengths[rule_matches], -pc.binary_length(rules).to_numpy())
        )
        matched_rows, first_indices = np.unique(
            row_indices[rule_matches][priority_order], return_index=True
        )
        best_rule_indices = np.full(len(hosts), -1)
        best_rule_indices[matched_rows] = priority_order[first_indices]
        take_indices = pa.array(best_rule_indices, mask=best_rule_indices < 0)
        return pa.StructArray.from_arrays(
            [rules, verdicts.cast(pa.binary())], ["rule", "verdict"]
        ).take(take_indices)

    def _domains(self, hosts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return source row indices and each host's domain suffixes of up to ``most_labels`` labels."""
        labels = pc.split_pattern(hosts, ".", max_splits=self.most_labels, reverse=True)
        end_offsets = labels.offsets.to_numpy()[1:]
        label_counts = labels.value_lengths().to_numpy()
        row_indices = [np.arange(len(hosts))]
        domains = [labels.values.take(end_offsets - 1)]
        for depth in range(2, self.most_labels + 1):
            has_more_labels = label_counts[row_indices[-1]] >= depth
            row_indices.append(row_indices[-1][has_more_labels])
            label = labels.values.take(end_offsets[row_indices[-1]] - depth)
            domains.append(
                pc.binary_join_element_wise(
                    label, domains[-1].filter(has_more_labels), b"."
                )
            )
        return np.concatenate(row_indices), pa.concat_arrays(domains)
