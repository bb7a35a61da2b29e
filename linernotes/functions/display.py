"""Display names and links, available as column expressions and as SQL functions.

Null values are rendered as the string `null`. Nothing is HTML-escaped: the tags are meant for a
notebook's table display and must not be served to a browser as is.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import format_string, lit, url_encode

# URL prefix for deep links to the music player's search.
SEARCH_PREFIX = "player://search:"

_FULL_NAME_FORMAT = "%s - %s"
_HTML_LINK_FORMAT = '%%html <a href="%s" target="_blank">%s</a>'

_SQL_FUNCTIONS = {
    "fullReleaseName(artist STRING, album STRING)": f"format_string('{_FULL_NAME_FORMAT}', artist, album)",
    "searchURL(text STRING)": f"format_string('%s%s', '{SEARCH_PREFIX}', url_encode(text))",
    "link(href STRING, text STRING)": f"format_string('{_HTML_LINK_FORMAT}', href, text)",
}


def full_release_name(artist: Column | str, album: Column | str) -> Column:
    """Format a release as `artist - album`, the name used for catalogue searches."""
    return format_string(_FULL_NAME_FORMAT, artist, album)


def search_url(text: Column | str, prefix: str = SEARCH_PREFIX) -> Column:
    """Build a player search URL, form-encoding the text."""
    return format_string("%s%s", lit(prefix), url_encode(text))


def link(href: Column | str, text: Column | str) -> Column:
    """Build an anchor tag that a notebook renders as HTML."""
    return format_string(_HTML_LINK_FORMAT, href, text)


def register_display_functions(spark: SparkSession) -> None:
    """Register `fullReleaseName`, `searchURL` and `link` as SQL UDFs, which Catalyst inlines."""
    for signature, body in _SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )
