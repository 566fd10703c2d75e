"""Product categories from free-text titles.

The vocabulary is a table of terms in priority order.  Every accepted spelling
of every term becomes one row, every distinct title is cut into its runs of
whole words, and the two are joined: the leftmost match wins, and priority
breaks ties at the same start.  Synonyms then fold the matched wording into a
category.  Neither table has a size limit, and the line table only joins the
categories of its distinct titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Categories too small to model on their own; they join "other".
MINOR_CATEGORIES = ("beach mat", "curtain", "bag", "bundle", "pouch", "candle")
OTHER = "other"

# Words (letters, digits and underscores) and what stands between them.
_PIECES = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+"
_WORD = r"^[\p{L}\p{Nd}_]"


def term_spellings(terms: DataFrame) -> DataFrame:
    """``spelling`` and smallest ``priority`` of everything the terms match.

    Inner spaces are optional, so is the last letter, and so is a plural s.
    """
    words = F.split(F.trim(F.lower("term")), " ")
    joined = F.aggregate(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 1, 1),
                         lambda made, word: F.flatten(F.transform(made, lambda m: F.array(
                             F.concat(m, word), F.concat(m, F.lit(" "), word)))))
    short = lambda s: F.substring(s, F.lit(1), F.length(s) - 1)
    endings = F.flatten(F.transform(joined, lambda s: F.array(
        s, F.concat(s, F.lit("s")), short(s), F.concat(short(s), F.lit("s")))))
    return (terms.select("priority", F.explode(endings).alias("spelling")).where(F.col("spelling").rlike(_WORD))
            .groupBy("spelling").agg(F.min("priority").alias("priority")))


def title_categories(titles: DataFrame, terms: DataFrame, synonyms: DataFrame, title: str = "item_name") -> DataFrame:
    """``title`` and ``category`` of every distinct title that matches a term."""
    spellings = term_spellings(terms)
    most_words = terms.agg(F.max(F.size(F.regexp_extract_all("term", F.lit(_PIECES), F.lit(0))))).first()[0] or 1
    pieces = (titles.select(title).distinct()
              .select(title, F.regexp_extract_all(F.lower(title), F.lit(_PIECES), F.lit(0)).alias("pieces")))
    runs = (pieces.select(title, "pieces", F.posexplode("pieces").alias("at", "word")).where(F.col("word").rlike(_WORD))
            .select(title, "at", F.explode(F.transform(
                F.sequence(F.lit(1), F.lit(most_words), F.lit(2)),
                lambda n: F.array_join(F.slice("pieces", F.col("at") + 1, n), ""))).alias("spelling")))
    first = (runs.join(spellings, "spelling").groupBy(title)
             .agg(F.min_by("spelling", F.struct("at", "priority", -F.length("spelling"))).alias("variant")))
    folded = synonyms.groupBy("variant").agg(F.min("category").alias("category"))
    return first.join(folded, "variant", "left").select(title, F.coalesce("category", "variant").alias("category"))


def category_group(category: Column) -> Column:
    """Collapse a missing or minor category into ``other``."""
    return F.when(category.isNull() | category.isin(*MINOR_CATEGORIES), F.lit(OTHER)).otherwise(category)


def with_category_group(lines: DataFrame, terms: DataFrame, synonyms: DataFrame,
                        title: str = "item_name") -> DataFrame:
    """Add ``category_group`` to every line."""
    found = title_categories(lines, terms, synonyms, title).select(title, category_group(F.col("category")).alias("_group"))
    return (lines.join(found, title, "left")
            .select(*lines.columns, F.coalesce("_group", F.lit(OTHER)).alias("category_group")))


def categorize_products(lines: DataFrame, terms: DataFrame, synonyms: DataFrame,
                        title: str = "item_name") -> DataFrame:
    """One row per distinct title with its ``category`` and ``category_group``."""
    titles = lines.select(title).distinct()
    found = title_categories(titles, terms, synonyms, title)
    return (titles.join(found, title, "left")
            .select(F.col(title).alias("item_name"), "category", category_group(F.col("category")).alias("category_group")))
