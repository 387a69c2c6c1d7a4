"""Column expressions for post text: cleaning, cashtags, tokens, stopwords.

All of them are built-in Spark expressions (Java regular expressions and
higher-order array functions), so they run inside the JVM on every row
without a Python worker, and they work the same on batch and stream input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it, spelled out so the Java
# engine and the Python helpers agree on every code point.
WS_CHARS = (r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
            r"\u2028\u2029\u202F\u205F\u3000")
# Letters and digits are told by the short \\w; only what else there is gets held
# against the long list of white space.
WS = f"[\\W&&[{WS_CHARS}]]"
NON_WS = f"[\\w[^{WS_CHARS}]]"

# A cashtag: '$' followed by one or more ASCII letters.
CASHTAG_PATTERN = r"\$[A-Za-z]+"
# Links: 'http' or 'www.' and the rest of the non-blank run.
LINK_PATTERN = f"[hw](?:(?<=h)ttp|(?<=w)ww\\.){NON_WS}+"
# Shortest [...] or (...) on one line; (?d) makes '.' stop only at '\n'.
BRACKET_PATTERN = r"(?d)\[.*?\]|\(.*?\)"
# HTML entities that are deleted, not decoded.
ENTITY_PATTERN = r"&(?:amp|lt|gt);"
# Word characters: Unicode letters and digits, and '_'.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"
# Runs of anything except ASCII letters, digits, '$' and '.'; white space is part of them.
SYMBOL_PATTERN = r"[\W_&&[^$.]]+"

TITLE_MARKER = " [TITLE_END] "


def cashtags(text: Column) -> Column:
    """Every cashtag in order, with case and repeats; an empty array for none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CASHTAG_PATTERN), 0)


def clean_post_text(text: Column) -> Column:
    """Clean a post for scoring and topics; cashtags are appended at the end.

    Steps, in order: null becomes ''; remember cashtags; delete links,
    bracketed text, entities, hashtags and mentions; turn every run of other
    symbols and white space into one space; append the cashtags; trim both ends.
    """
    raw = F.coalesce(text, F.lit(""))
    s = F.regexp_replace(raw, LINK_PATTERN, "")
    s = F.regexp_replace(s, BRACKET_PATTERN, "")
    s = F.regexp_replace(s, ENTITY_PATTERN, "")
    s = F.regexp_replace(s, HASHTAG_PATTERN, "")
    s = F.regexp_replace(s, MENTION_PATTERN, "")
    s = F.trim(F.regexp_replace(s, SYMBOL_PATTERN, " "))
    return F.trim(F.concat(s, F.lit(" "), F.array_join(cashtags(raw), " ")))


def merge_title(title: Column, body: Column) -> Column:
    """Forum title and body as one text, nulls as '', joined by the marker."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(TITLE_MARKER),
                    F.coalesce(body, F.lit("")))


def word_count(text: Column) -> Column:
    """Number of white-space separated tokens (0 for null or blank)."""
    return F.size(tokens(text))


def has_words(text: Column, n: int) -> Column:
    """Whether a text has at least n white-space separated tokens; it is read no further than those."""
    if n < 1:
        return F.lit(True)
    return F.coalesce(text, F.lit("")).rlike(f"{NON_WS}(?:{NON_WS}*+{WS}++{NON_WS}){{{n - 1}}}")


def tokens(text: Column) -> Column:
    """White-space separated tokens; an empty array for null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{WS}+"),
                    lambda t: F.length(t) > 0)


# English function words dropped before topic modelling (a standard list of
# common English stopwords), followed by the market words every post shares.
ENGLISH_STOPWORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your "
    "yours yourself yourselves he him his himself she she's her hers herself "
    "it it's its itself they them their theirs themselves what which who whom "
    "this that that'll these those am is are was were be been being have has "
    "had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before "
    "after above below to from up down in out on off over under again further "
    "then once here there when where why how all any both each few more most "
    "other some such no nor not only own same so than too very s t can will "
    "just don don't should should've now d ll m o re ve y ain aren aren't "
    "couldn couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven "
    "haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan "
    "shan't shouldn shouldn't wasn wasn't weren weren't won won't wouldn "
    "wouldn't"
).split()

MARKET_STOPWORDS = ["stock", "stocks", "share", "shares", "price", "market",
                    "buy", "sell", "call", "put"]


def topic_text(content: Column, ticker: Column,
               stopwords: list[str] | None = None) -> Column:
    """Lower-case, drop stopwords and the post's own ticker as whole tokens.

    Order and repeats are kept, so this is a filter, not a set difference.
    """
    stop = stopwords if stopwords is not None else ENGLISH_STOPWORDS + MARKET_STOPWORDS
    own = F.lower(ticker)
    # A literal IN list becomes a hash-set lookup per token.
    kept = F.filter(tokens(F.lower(content)),
                    lambda t: ~t.isin(sorted(set(stop))) & (t != F.coalesce(own, F.lit(""))))
    return F.array_join(kept, " ")


def iso_day(text: Column) -> Column:
    """Calendar day of an ISO-8601 instant: the text before 'T'; the zone is ignored."""
    return F.try_to_date(F.substring_index(text, "T", 1), "yyyy-MM-dd")


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant text ('...Z' or with an offset) as a timestamp."""
    return F.try_to_timestamp(text)
