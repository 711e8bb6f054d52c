"""Readable text of web pages."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


@F.pandas_udf(StringType())
def visible_text(pages: pd.Series) -> pd.Series:
    """Text outside tags, scripts, styles and comments, with entities decoded; null stays null."""
    return pages.map(lambda page: html.unescape(MARKUP.sub(" ", page)), na_action="ignore")
