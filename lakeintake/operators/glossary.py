"""Build business glossary terms from the business names and descriptions of fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.text import has_text, remove_substring
from lakeintake.sources.tables import Catalog


def get_term_definitions(catalog: Catalog) -> DataFrame:
    """Return a term name (spaces removed) and single-line definition for each field with a business name and description."""
    documented_fields = catalog.fields.where(
        has_text(F.col("business_name")) & F.isnotnull("business_desc")
    )
    entities = catalog.entities.selectExpr("nid AS entity_nid", "sname AS entity_name")
    return documented_fields.join(entities, "entity_nid").select(
        "entity_nid",
        "entity_name",
        F.col("sname").alias("field_name"),
        "business_name",
        remove_substring(F.col("business_name"), " ").alias("term_name"),
        F.regexp_replace("business_desc", r"[\r\n]+", " ").alias("definition"),
    )


def build_term_documents(catalog: Catalog, category: str) -> DataFrame:
    """Build one term document per distinct business name and ``entity.field - definition`` text."""
    terms = get_term_definitions(catalog).selectExpr(
        "business_name",
        "term_name AS name",
        "concat(trim(entity_name), '.', trim(field_name), ' - ', definition) AS short_description",
    )
    constant_columns = {
        "_type": F.lit("term"),
        "status": F.lit("ACCEPTED"),
        "parent_category": F.lit(category),
    }
    return terms.distinct().drop("business_name").withColumns(constant_columns)


def find_term_collisions(catalog: Catalog) -> DataFrame:
    """Find terms that would be published with multiple definitions, along with each term's most frequent definition."""
    fields = get_term_definitions(catalog)
    collisions = (
        fields.groupBy("term_name", "definition")
        .agg(F.count("*").alias("fields"))
        .groupBy("term_name")
        .agg(
            F.sum("fields").alias("field_count"),
            F.count("*").alias("definition_count"),
            F.expr("min_by(definition, struct(-fields, definition)) AS top_definition"),
        )
        .where("definition_count > 1")
    )
    usage_counts = fields.groupBy("term_name").agg(
        F.count_distinct("entity_nid").alias("entity_count"),
        F.count_distinct("business_name").alias("spelling_count"),
    )
    return collisions.join(usage_counts, "term_name").select(
        "term_name",
        "field_count",
        "entity_count",
        "spelling_count",
        "definition_count",
        "top_definition",
    )


def diff_terms(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two exports, returning document counts and a ``term_state`` for each name and description."""
    combined = before.withColumn("is_new", F.lit(False)).union(
        after.withColumn("is_new", F.lit(True))
    )
    counts = [
        F.expr("count_if(NOT is_new) AS documents_before"),
        F.expr("count_if(is_new) AS documents_after"),
    ]
    state = "CASE WHEN documents_before = 0 THEN 'added' WHEN documents_after = 0 THEN 'withdrawn' ELSE 'kept' END"
    return (
        combined.groupBy("name", "short_description")
        .agg(*counts)
        .withColumn("term_state", F.expr(state))
    )
