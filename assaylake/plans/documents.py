"""Write the executive and catalogue reports and their underlying metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from assaylake.reports import narrative
from assaylake.reports.catalogue import compute_documentation_metrics
from assaylake.reports.narrative import Section
from assaylake.reports.overview import (
    compute_executive_metrics,
    compute_recommendation_metrics,
)
from assaylake.session import run_concurrently
from assaylake.sources import files
from assaylake.sources.tables import create_local_dataframe


def store_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write a small DataFrame of report metrics as one JSON document and read it back."""
    spark = metrics.sparkSession
    files.write_json(spark, path, [row.asDict() for row in metrics.collect()])
    return spark.read.schema(metrics.schema).json(path, multiLine=True)


def _write_documents(
    spark: SparkSession,
    out_dir: str,
    executive_sections: Iterable[Section],
    catalogue_sections: Iterable[Section],
) -> list[tuple]:
    documents = {
        "rapport_executif": ("Rapport exécutif", executive_sections),
        "catalogue": ("Catalogue des tests", catalogue_sections),
    }
    rows = []
    for name, (heading, sections) in documents.items():
        section_rows = [
            (name, position, *section)
            for position, section in enumerate(sections, start=1)
        ]
        body = "".join(
            f"\n## {title}\n\n{text}\n" for _, _, title, text in section_rows
        )
        files.write_text(spark, f"{out_dir}/{name}.md", f"# {heading}\n{body}")
        rows += section_rows
    return rows


def write_reports(results: DataFrame, catalogue: DataFrame, out_dir: str) -> DataFrame:
    """Write both reports as Markdown, and return their sections in document order."""
    spark = results.sparkSession
    executive_metrics, catalogue_metrics, recommendations = run_concurrently(
        spark,
        lambda: compute_executive_metrics(results).collect(),
        lambda: compute_documentation_metrics(results, catalogue).collect(),
        lambda: narrative.recommendations(
            compute_recommendation_metrics(results, catalogue).collect()
        ),
    )
    rows = _write_documents(
        spark,
        out_dir,
        [
            *narrative.render_executive_report(executive_metrics),
            *narrative.render_executive_recommendations(recommendations),
        ],
        [
            *narrative.render_catalogue_documentation(catalogue_metrics),
            *narrative.render_catalogue_recommendations(recommendations),
        ],
    )
    return create_local_dataframe(
        spark, "document string, rang int, titre string, texte string", rows
    )


def write_recommendations(
    results: DataFrame, catalogue: DataFrame, out_dir: str
) -> DataFrame:
    """Write both reports' recommendations as Markdown, and return each with its metrics."""
    spark = results.sparkSession
    metrics = compute_recommendation_metrics(results, catalogue).collect()
    recommendations = narrative.recommendations(metrics)
    sections = narrative.render_executive_recommendations(
        recommendations
    ), narrative.render_catalogue_recommendations(recommendations)
    _write_documents(spark, out_dir, *sections)
    schema = "sujet string, nom_mois string, volume bigint, pct double, recommandation string"
    return create_local_dataframe(
        spark, schema, [(*row, recommendations[row.sujet]) for row in metrics]
    )
