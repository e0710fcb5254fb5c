"""The ranked-feature text, its allow-list, and feature-name lookups in the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.joins import lookup

# Domains an allow-list entry may name: '<domain>_concept_<digits>'.
ALLOW_LIST_DOMAINS = ["condition", "procedure", "drug", "observation"]
ALLOW_LIST_PATTERN = r"(condition|procedure|drug|observation)_concept_([0-9]+)"


def parse_allow_list(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Every '<domain>_concept_<digits>' occurrence anywhere in the text, as distinct (domain, concept_id).

    Matches may be glued to other text or to each other; matching is case-sensitive and takes the
    longest run of ASCII digits. Codes that do not fit an int are skipped.
    """
    found = lines.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(ALLOW_LIST_PATTERN), 0)).alias("m"))
    return (found.select(
        F.regexp_extract("m", ALLOW_LIST_PATTERN, 1).alias("domain"),
        F.regexp_extract("m", ALLOW_LIST_PATTERN, 2).try_cast("int").alias("concept_id"))
        .where(F.col("concept_id").isNotNull())
        .distinct())


def allow_list_dict(allow: DataFrame) -> dict[str, list[int]]:
    """Collect a parsed allow-list (a small vocabulary, bounded by the size of the feature text)."""
    out: dict[str, list[int]] = {d: [] for d in ALLOW_LIST_DOMAINS}
    for row in allow.collect():
        out.setdefault(row["domain"], []).append(int(row["concept_id"]))
    return {k: sorted(v) for k, v in out.items()}


def feature_lines(feature_list: DataFrame) -> DataFrame:
    """Lines naming a feature: trimmed, non-empty and not starting with '#'."""
    trimmed = F.trim(F.col("line"))
    return (feature_list.select("line_no", trimmed.alias("feature"))
            .where((F.col("feature") != F.lit("")) & ~F.col("feature").startswith("#")))


def annotate_features(features: DataFrame, concept: DataFrame, name_col: str = "feature") -> DataFrame:
    """Attach the concept that the trailing run of digits in a feature name points to."""
    ids = features.withColumn("concept_id", F.regexp_extract(F.col(name_col), r"([0-9]+)$", 1).try_cast("int"))
    dim = concept.select(F.col("concept_id").alias("_cid"), "concept_name", "domain_id", "vocabulary_id")
    return lookup(ids, dim.dropDuplicates(["_cid"]), "concept_id", "_cid")


def vocabulary_coverage(annotated: DataFrame, concept: DataFrame) -> DataFrame:
    """How much of an annotated feature list maps onto the vocabulary, with the ids that do not."""
    known = concept.select(F.col("concept_id").alias("_known")).distinct()
    marked = annotated.join(known, annotated["concept_id"] == known["_known"], "left")
    is_mapped = F.col("_known").isNotNull()
    return marked.agg(
        F.count(F.lit(1)).alias("features"),
        F.count("concept_id").alias("with_id"),
        F.count_if(is_mapped).alias("mapped"),
        (F.count("concept_id") - F.count_if(is_mapped)).alias("unmapped"),
        F.count_if(F.col("concept_name").isNull()).alias("null_names"),
        F.array_sort(F.collect_set(F.when(~is_mapped, F.col("concept_id")))).alias("unmapped_ids"),
        F.array_sort(F.collect_set(F.when(is_mapped, F.col("vocabulary_id")))).alias("vocabularies"),
    )
