"""debtlens: Spark jobs for country x series x year external-debt panels.

Clean a wide data export and its metadata into a long panel, publish it as a
star schema, and answer ranking, share, trend, distribution and data-quality
questions, each as a DataFrame built from Spark's own expressions.
"""

from debtlens.config import DEFAULT_CONFIG, PanelConfig

__all__ = ["DEFAULT_CONFIG", "PanelConfig"]
