"""Find duplicate statement files and the groups of files that they connect.

One fingerprint can cover a large fraction of all files, so duplicates are aggregated rather than
joined pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.components import find_connected_components
from candlewick.operators.joins import salted_join
from candlewick.operators.statements import amounts_in
from candlewick.runtime import materialized


def _fingerprint() -> Column:
    """Hash a statement's typed periods and amounts with SHA-256, preserving null positions."""
    content = F.struct("periods", F.transform("lines", amounts_in).alias("amounts"))
    return F.sha2(F.to_json(content), 256).alias("fingerprint")


def _group_sizes() -> list[Column]:
    return [F.count("*").alias("files"), F.count_distinct("company").alias("companies")]


def find_duplicates(statements: DataFrame) -> DataFrame:
    """Find files with identical periods and amounts, regardless of company or dialect.

    ``same_text`` indicates whether a file is an exact copy of ``first_path``, the group's minimum
    path, based on ``text_hash``.
    """
    files = materialized(
        statements.select("path", "company", "text_hash", _fingerprint())
    )
    duplicate_groups = (
        files.groupBy("fingerprint")
        .agg(F.min(F.struct("path", "text_hash")).alias("first"), *_group_sizes())
        .filter(F.col("files") > 1)
    )
    return salted_join(files, duplicate_groups, ["fingerprint"], "path").select(
        "path",
        "company",
        F.col("first.path").alias("first_path"),
        "files",
        "companies",
        (F.col("text_hash") == F.col("first.text_hash")).alias("same_text"),
    )


def find_linked_groups(statements: DataFrame) -> DataFrame:
    """Group files into connected components linked by a shared company or fingerprint.

    The graph's nodes are companies. Each is linked to the first company, in sort order, with the
    same fingerprint, so there is at most one edge per file.
    """
    files = materialized(statements.select("path", "company", _fingerprint()))
    shared_fingerprints = (
        files.groupBy("fingerprint")
        .agg(F.min("company").alias("first"), F.max("company").alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    edges = salted_join(files, shared_fingerprints, ["fingerprint"], "path").select(
        "company", "first"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "company")
    members = materialized(
        salted_join(files, components, ["company"], "path", "left").select(
            "path", "company", F.coalesce("root", "company").alias("root")
        )
    )
    group_stats = members.groupBy("root").agg(
        F.min("path").alias("group_path"), *_group_sizes()
    )
    return salted_join(members, group_stats, ["root"], "path").drop("root")
