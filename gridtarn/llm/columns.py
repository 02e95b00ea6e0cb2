"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.columns import column

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col: str | Column) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(col).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(col: str | Column) -> Column:
    """Hash the text to a 16-byte join key, so that document ids may be null or duplicated."""
    return F.unhex(F.substring(F.sha2(text_or_empty(col), 256), 1, 32))


def word_count(col: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(col), F.lit(WORD)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles at each step. Appending to an accumulator would copy it each time and take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.ceil(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        )
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


@dataclass(frozen=True)
class PassthroughColumns:
    """Passes input columns through an operator under temporary aliases to avoid column name collisions."""

    source: DataFrame

    def beside(self, **working_cols: Column) -> DataFrame:
        """Alias the source columns and append ``working_cols``, which are resolved against the original names."""
        return self.source.select("*", *working_cols.values()).toDF(
            *self._neutral_names(), *working_cols
        )

    def restore(self, rows: DataFrame, **new_cols: Column) -> DataFrame:
        """Select the source columns under their original names, then ``new_cols``, replacing any of the same name."""
        replaced = {name.lower() for name in new_cols}
        name_pairs = zip(self._neutral_names(), self.source.columns, strict=True)
        renames = {
            alias: name for alias, name in name_pairs if name.lower() not in replaced
        }
        return rows.select(*renames, *new_cols.values()).toDF(
            *renames.values(), *new_cols
        )

    def _neutral_names(self) -> list[str]:
        return [f"_carried_{position}" for position in range(len(self.source.columns))]
