"""shipnotes: release notes and pull-request label audits for many repositories, on Spark.

The library turns exported pull-request records, tags, release plans and raw
``git log`` text into release-note tables (work in progress, features, fixes
ranked by severity, uncategorised changes, old pull requests), leaves out
changes that were reverted since the previous release, and audits type labels
against each pull request's description checkboxes, draft state and age.

Every step is a DataFrame transformation built from Spark's own functions, so
one job covers any number of repositories and scales with the cluster.
"""

from shipnotes.config import DEFAULT_AS_OF, SECTIONS

__all__ = ["DEFAULT_AS_OF", "SECTIONS"]
