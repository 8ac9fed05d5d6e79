"""Column expressions that pull typed fields out of access-log and song-log text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# URL prefix of item pages; matched case-sensitively and without a closing
# slash, so '/musical/7.html' is item 7.
ITEM_PREFIX = "/music"


def request_url(request: Column) -> Column:
    """The URL of a ``METHOD url PROTOCOL`` request: its second space-separated token.

    Trailing spaces do not count; NULL when there is no second token.
    """
    stripped = F.rtrim(request)
    return F.when(F.instr(stripped, " ") > 0, F.substring_index(F.substring_index(stripped, " ", 2), " ", -1))


def item_id(url: Column, prefix: str = ITEM_PREFIX) -> Column:
    """Item id of a request URL.

    0 unless the URL starts with ``prefix``; otherwise the third
    '/'-separated piece up to its last dot, read as a signed INT.  NULL when
    that piece is missing, has no dot, or is not such a number.
    """
    digits = F.regexp_extract(url, r"^[^/]*/[^/]*/([+-]?[0-9]+)\.[^./]*(?:/|\z)", 1)
    number = F.when(digits != "", digits.try_cast("int"))
    return F.when(~url.startswith(prefix), F.lit(0)).otherwise(number)


def referrer_host(referrer: Column) -> Column:
    """Host of a referrer URL, or NULL when there is none.

    After every '//' becomes '/', the host is the text between the first and
    second '/', provided it is non-empty and a character other than '/'
    follows the second '/'.  Case, port and user info are kept.
    """
    collapsed = F.replace(referrer, F.lit("//"), F.lit("/"))
    host = F.regexp_extract(collapsed, r"(?s)^[^/]*/([^/]*)/.*[^/]", 1)
    return F.when(host != "", host)


def song_id(line: Column) -> Column:
    """Song id of a song-log line, or NULL when the line has none.

    Takes the last space-separated token after trailing spaces are removed,
    strips trailing ':' characters and splits on ':'.  The id is the second
    piece without its last character, whatever that is; it may be empty.
    """
    token = F.substring_index(F.rtrim(line), " ", -1)
    piece = F.get(F.split(F.rtrim(token, F.lit(":")), ":"), 1)
    return F.left(piece, F.length(piece) - 1)
