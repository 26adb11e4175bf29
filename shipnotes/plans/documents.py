"""Release-note and label-audit documents, one text document per repository.

``release_notes_document`` and ``label_audit_document`` return the ordered
line tables ``(repo, key, text)``; the ``write_*`` functions write them as
``repo=<name>/part-*`` text files (parts in name order form the document).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shipnotes import config
from shipnotes.operators import release as R
from shipnotes.operators import render
from shipnotes.plans.context import Workspace


def release_notes_document(
    spark: SparkSession,
    root: str,
    as_of: datetime = config.DEFAULT_AS_OF,
    sections=config.SECTIONS,
    title_width: int = render.TITLE_WIDTH,
) -> DataFrame:
    """Line table of every planned repository's release notes."""
    requested = R.validate_sections(sections)
    ws = Workspace(spark, root, as_of=as_of)
    report = config.materialize(ws.report(requested))
    counts = R.section_counts(report, ws.plans, requested)
    lines = render.release_document_lines(report, counts, requested, title_width, ws.n_plans)
    return lines.select("repo", "key", "text")


def label_audit_document(
    spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF, title_width: int = render.TITLE_WIDTH
) -> DataFrame:
    """Line table of every planned repository's label-audit document."""
    ws = Workspace(spark, root, as_of=as_of)
    counts = config.materialize(ws.audit_counts())
    lines = render.audit_document_lines(ws.audit_tables(), counts, title_width, ws.n_plans)
    return lines.select("repo", "key", "text")


def write_release_notes(spark: SparkSession, root: str, path: str, **kwargs) -> str:
    render.write_documents(release_notes_document(spark, root, **kwargs), path)
    return path


def write_label_audit_document(spark: SparkSession, root: str, path: str, **kwargs) -> str:
    render.write_documents(label_audit_document(spark, root, **kwargs), path)
    return path

