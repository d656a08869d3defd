r"""Translate dictionary patterns to Java regular expressions and extract their required literals.

A *plain* pattern uses only literal characters, ``|``, ``\b``, ``.?`` and ``.*``. Each of its
alternatives can match only text containing its longest literal substring, its *anchor*. Any other
pattern is *free-form*. It is not split, and every match contains at least one of its anchors. If
no anchor can be extracted, it gets the empty anchor and must be evaluated against every text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word character class for each word boundary mode.
WORD_CHARACTERS = {"ascii": r"\w", "unicode": r"[\p{L}\p{M}\p{Nd}_]"}

_PLAIN_SYNTAX = r"\A(?:[^\\.^$*+?()\[\]{}]++|\\b|\.[?*])*+\z"
_WILDCARD_OR_BOUNDARY = r"\\b|\.[?*]"
_BOUNDARY_THEN_WORD = r"(?<![^|])\\b([\p{L}\d&&[\x00-\uffff]]+)"

# One regex token: a quoted sequence, an escape, a (possibly nested) class, or a single character.
_INNER_CLASS = r"\[\^?+\]?+(?:[^\[\]\\]|\\.)*+\]"
_REGEX_TOKEN = rf"\\Q.*?(?:\\E|\z)|\\.|\[\^?+\]?+(?:[^\[\]\\]|\\.|{_INNER_CLASS})*+\]|."

# The syntax supported by literal extraction. Excludes flags, backreferences and character codes.
_ESCAPE = r"\\(?:[^A-Za-z0-9]|[AbBdDhnrsStwWzZ]|[pP]\{[^}]*+\})"
_CLASS = rf"\[\^?+\]?+(?:[^\[\]\\]|{_ESCAPE})*+\]"
_QUANTIFIER = r"(?:[*+?]|\{[0-9]++(?:,[0-9]*+)?\})"
_GROUP_START = r"\((?:\?(?:[:>]|<?[=!])|(?!\?))"
_SUPPORTED_SYNTAX = (
    rf"\A(?:{_ESCAPE}|{_CLASS}|{_QUANTIFIER}|{_GROUP_START}|[^\\\[({{])*+\z"
)

# After these rewrites, every remaining literal is required by any match that takes its branch.
_REQUIRED_LITERAL_REWRITES = (
    # Treat character classes and escapes as wildcards, and positive lookarounds as ordinary groups.
    (rf"{_ESCAPE}|{_CLASS}", "."),
    (r"\(\?(?:[:>]|<?=)", "("),
    # From here, "[" opens a negative lookaround, "*" is any optional quantifier and "+" any other.
    (r"\(\?<?!", "["),
    (rf"{_QUANTIFIER}*?(?:[*?]|\{{0[0-9,]*+\}}){_QUANTIFIER}*+", "*"),
    (r"\{[0-9,]++\}", "+"),
    # Optional or negated parts become wildcards, or get an empty alternative if they nest groups.
    (r"\[[^()\[]*+\)|\([^()\[]*+\)\*", "."),
    (r"\[", "(|"),
    (r"\)\*", "|)"),
    (r"(?s).\*", "."),
)
_NON_LITERAL = r"[.^$+()\]}]"


def is_plain(pattern: Column) -> Column:
    """Return whether a pattern uses only the plain syntax, which guarantees that it is valid."""
    return pattern.rlike(_PLAIN_SYNTAX)


def java_regex(pattern: Column, boundary_mode: str = "ascii") -> Column:
    r"""Translate a pattern for ``regexp_like``, with ``.`` matching anything but a line feed.

    ``\b`` is expanded to lookarounds because its behaviour differs between Java releases. ``^``
    and ``$`` match only at the very start and end of the text.
    """
    optimised = F.when(
        is_plain(pattern), _defer_boundary_checks(_without_backtracking(pattern))
    )
    return _expand_word_boundaries(
        optimised.otherwise(_with_strict_end_anchors(pattern)), boundary_mode
    )


def span_regex(pattern: Column) -> Column:
    """Like ``java_regex``, but preserve match spans; empty matches never split a surrogate pair."""
    regex = _expand_word_boundaries(_with_strict_end_anchors(pattern), "ascii")
    return F.concat(F.lit("(?:"), regex, F.lit(r")(?![\uDC00-\uDFFF])"))


def prefilter_pattern(pattern: Column) -> Column:
    """Build a plain pattern that matches any text with a substring matching ``pattern`` on its own.

    For a free-form pattern, this is an alternation of its anchors. However the groups are nested,
    a match covers a whole ``|``-delimited segment and so requires that segment's longest literal.
    """
    simplified = pattern
    for regex, replacement in _REQUIRED_LITERAL_REWRITES:
        simplified = F.regexp_replace(simplified, regex, replacement)
    anchors = F.transform(
        F.split(simplified, r"\|"),
        lambda part: _longest_string(F.split(part, _NON_LITERAL)),
    )
    prefilter = F.when(
        pattern.rlike(_SUPPORTED_SYNTAX), F.array_join(F.array_distinct(anchors), "|")
    )
    return F.when(~is_plain(pattern), prefilter.otherwise("")).otherwise(pattern)


def alternatives(pattern: Column, boundary_mode: str = "ascii") -> Column:
    """Return the ``anchor``, ``regex`` and maximum match length (``max_bytes``) per alternative.

    ``regex`` is null if matching the anchor is sufficient, and ``max_bytes`` is null if unbounded.
    """
    plain = is_plain(pattern)

    def to_struct(alternative: Column) -> Column:
        anchor = _longest_string(F.split(alternative, _WILDCARD_OR_BOUNDARY))
        is_literal = plain & ~alternative.rlike(_WILDCARD_OR_BOUNDARY)
        regex = java_regex(F.when(plain, alternative).otherwise(pattern), boundary_mode)
        longest_match = F.replace(
            F.replace(alternative, F.lit(r"\b")), F.lit(".?"), F.lit("\U0010ffff")
        )
        return F.struct(
            anchor.alias("anchor"),
            F.when(~is_literal, regex).alias("regex"),
            F.when(
                plain & ~alternative.contains(".*"), F.octet_length(longest_match)
            ).alias("max_bytes"),
        )

    return F.transform(F.split(prefilter_pattern(pattern), r"\|"), to_struct)


def without_boundaries(pattern: Column) -> Column:
    """Remove word boundaries, giving a superset of the pattern's matches in any boundary mode."""
    return _replace_token(pattern, r"\\b", "")


def _expand_word_boundaries(pattern: Column, boundary_mode: str) -> Column:
    word_char = WORD_CHARACTERS[boundary_mode]
    boundary = f"(?:(?<={word_char})(?!{word_char})|(?<!{word_char})(?={word_char}))"
    return F.concat(F.lit("(?d)"), _replace_token(pattern, r"\\b", boundary))


def _with_strict_end_anchors(pattern: Column) -> Column:
    """Use absolute start and end anchors, as Java's ``$`` also matches before a final line feed."""
    for token, replacement in ((r"\^", r"\A"), (r"\$", r"\z"), (r"\\B", r"(?!\b)")):
        pattern = _replace_token(pattern, token, replacement)
    return pattern


def _replace_token(pattern: Column, token: str, replacement: str) -> Column:
    """Replace a regex token wherever it is not escaped, quoted or inside a character class."""
    token_regex = rf"(?s)\G((?:(?!{token})(?>{_REGEX_TOKEN}))*+){token}"
    return F.regexp_replace(
        pattern, token_regex, "$1" + replacement.replace("\\", "\\\\")
    )


def _defer_boundary_checks(plain_pattern: Column) -> Column:
    """Check a leading boundary after matching its word, which rejects most positions faster."""
    return F.regexp_replace(plain_pattern, _BOUNDARY_THEN_WORD, r"$1(?<=\\b$1)")


def _without_backtracking(plain_pattern: Column) -> Column:
    """Rewrite ``a.*b`` to atomically match the first ``a`` on each line, then the next ``b``.

    No later position can succeed if these fail, and backtracking takes minutes on a long text.
    """
    line_anchored = F.regexp_replace(plain_pattern, r"[^|]*\.\*[^|]*", "(?:(?<!.).*$0)")
    non_greedy = F.replace(line_anchored, F.lit(".?"), F.lit(".??"))
    return F.replace(non_greedy, F.lit(".*"), F.lit(")(?>.*?"))


def _longest_string(texts: Column) -> Column:
    by_length = F.transform(
        texts, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    return F.array_max(by_length)["text"]
