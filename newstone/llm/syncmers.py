"""Document fingerprints from closed syncmers, with built-in functions only.

A k-mer is a closed syncmer if the smallest of its inner s-mers, in hash order, is its first or its
last (Edgar, "Syncmers are more sensitive than minimizers", 2021). That depends on the k-mer alone,
so a passage has the same anchors wherever it stands, and any k - s consecutive k-mers hold one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newstone.functions.arrays import indices, let
from newstone.llm.documents import DOCUMENT_KEY, key_columns, text_or_empty
from newstone.llm.ordering import IdRanges
from newstone.session import prepare

# Thai and Lao, kana, and ideographs: scripts that are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
# What the symbols of a text can be: its words, with each character of such a script as one,
# or its code points.
WORDS = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTERS = r"(?s)."
_WRITTEN_CODE_BITS = 40


@dataclass(frozen=True)
class Syncmers:
    """Anchors of ``k`` symbols, chosen by inner substrings of ``s``; about 2 in k - s + 1 are.

    Two texts that share a passage of 2k - s - 1 symbols share an anchor in it.
    """

    k: int = 7
    s: int = 2
    symbol: str = WORDS

    def __post_init__(self):
        if self.s < 1 or not 2 <= self.k - self.s <= 255:
            raise ValueError("s must be positive, and from 2 to 255 less than k")

    def fingerprint(self, text: Column | str) -> Column:
        """The anchors of a whole text in order: ``position`` in symbols from 0, and ``code``.

        A text with symbols but no syncmer gets one anchor for all of it. A null text, and one
        without symbols, gets none. An edge s-mer that ties for smallest counts as smallest. Being
        a column function, it is indifferent to other columns, repeated rows and empty tables.
        """

        def anchors(symbols: Column) -> Column:
            smers = F.transform(
                indices(F.size(symbols) - self.s + 1),
                lambda at: F.xxhash64(
                    *[symbols[_add_offset(at, offset)] for offset in range(self.s)]
                ),
            )
            whole = F.array(_anchor(F.lit(0), F.xxhash64(symbols)))
            return let(
                let(smers, self._closed),
                lambda found: F.when(
                    (F.size(found) == 0) & (F.size(symbols) > 0), whole
                ).otherwise(found),
            )

        return let(
            F.regexp_extract_all(text_or_empty(text), F.lit(self.symbol), 0), anchors
        )

    def with_next(self, documents: DataFrame) -> DataFrame:
        """Each ``doc_id`` with its ``text`` and ``anchors``, and those of the next document.

        These are ``next_text`` and ``next_anchors``. Ids ascend, null last and ties by a hash of
        the text, and the first document follows the last. A null text counts as empty, repeated
        rows follow each other, other columns are left out, and no rows give no rows.

        Texts are shuffled once, into ranges of ids. The first document of a range also goes to the
        end of the range before it as a guest, so every document finds the next in its own range.
        """
        prepare(documents.sparkSession)
        texts = documents.select(
            *key_columns(), "doc_id", text_or_empty().alias("text")
        )
        ranges = IdRanges(sorted(set(IdRanges.of(texts, F.col("doc")).starts)))
        home, own = F.col("home"), ["text", "anchors"]
        roles = F.when(ranges.start(home) == F.col("doc"), F.lit([0, 1])).otherwise(
            F.lit([0])
        )
        in_order = Window.partitionBy("range").orderBy("is_guest", *DOCUMENT_KEY)
        following = {f"next_{name}": F.lead(name).over(in_order) for name in own}
        return (
            texts.withColumn("home", ranges.index(F.col("doc")))
            .withColumn("is_guest", F.explode(roles))
            .withColumn(
                "range", F.pmod(home - F.col("is_guest"), max(len(ranges.starts), 1))
            )
            .repartition("range")
            .sortWithinPartitions("range", "is_guest", *DOCUMENT_KEY)
            .withColumn("anchors", self.fingerprint("text"))
            .withColumns(following)
            .filter(F.col("is_guest") == 0)
            .select("doc_id", *own, *following)
        )

    def compare_edits(self, documents: DataFrame) -> DataFrame:
        """How well fingerprints tell each text's ``edited_text`` from an unrelated one, the next.

        The rows are those of ``with_next``, and each gives one with its length, a digest of the
        edit, both fingerprints as text, and its likeness to the edit, to the next document and, by
        position, to the edit again. A null edit counts as empty.
        """
        own = F.col("anchors")
        edited = F.col("edited_anchors")
        return documents.withColumn(
            "edited_anchors", self.fingerprint("edited_text")
        ).select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(text_or_empty("edited_text"), 256).alias("edited_sha256"),
            fingerprint_to_base64(own).alias("fingerprint"),
            fingerprint_to_base64(edited).alias("edited_fingerprint"),
            fingerprint_similarity(own, edited).alias("near_edited"),
            fingerprint_similarity(own, F.col("next_anchors")).alias("near_next"),
            aligned_similarity(own, edited).alias("aligned_edited"),
        )

    def shared_passages(self, pairs: DataFrame) -> DataFrame:
        """Where the two fingerprints ``left`` and ``right`` of each distinct ``pair`` agree.

        Anchors with one code match in order, the n-th on the left with the n-th on the right.
        Matches that have the same shift and overlap or touch form a passage, which is returned
        as ``pair, left_start, right_start, length, n_anchors``, all counted in symbols. A null
        or empty fingerprint shares nothing, nor does a null ``pair``. Repeated rows count once,
        other columns are ignored, and no rows give no rows.
        """

        def occurrences(side: str) -> DataFrame:
            nth = F.row_number().over(
                Window.partitionBy("pair", "code").orderBy("position")
            )
            anchors = pairs.select("pair", F.inline(side)).distinct()
            return anchors.select(
                "pair", "code", nth.alias("nth"), F.col("position").alias(side)
            )

        left = F.col("left")
        diagonal = Window.partitionBy("pair", "shift").orderBy("left")
        return (
            occurrences("left")
            .join(occurrences("right"), ["pair", "code", "nth"])
            .withColumn("shift", F.col("right") - left)
            .withColumn("is_apart", left - F.lag("left").over(diagonal) > self.k)
            .withColumn("passage", F.count_if("is_apart").over(diagonal))
            .groupBy("pair", "shift", "passage")
            .agg(
                F.min("left").alias("left_start"),
                F.min("right").alias("right_start"),
                (F.max("left") - F.min("left") + self.k).alias("length"),
                F.count("*").alias("n_anchors"),
            )
            .drop("shift", "passage")
        )

    def _closed(self, smers: Column) -> Column:
        last = self.k - self.s
        covering = sorted({*range(0, last, self.s), last})

        def is_closed(at: Column) -> Column:
            inner = F.slice(smers, at + 2, last - 1)
            return F.least(smers[at], smers[at + last]) <= F.array_min(inner)

        return F.transform(
            F.filter(indices(F.size(smers) - last), is_closed),
            lambda at: _anchor(
                at, F.xxhash64(*[smers[_add_offset(at, offset)] for offset in covering])
            ),
        )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints' codes; two empty ones have likeness 1."""
    return _jaccard(first["code"], second["code"])


def aligned_similarity(first: Column, second: Column) -> Column:
    """As ``likeness``, but an anchor is shared only if it also stands in the same place.

    The fingerprints are first moved so that the middle one of their shared codes is level. A text
    therefore stays like itself behind a new heading, but not with its paragraphs shuffled.
    """

    def position_of(code: Column, anchors: Column) -> Column:
        return anchors[F.array_position(anchors["code"], code) - 1]["position"]

    def placed(anchors: Column, level: Column) -> Column:
        def from_origin(origin: Column) -> Column:
            return F.transform(
                anchors, lambda a: F.xxhash64(a["code"], a["position"] - origin)
            )

        return let(position_of(level, anchors), from_origin)

    def levelled(shared: Column) -> Column:
        middle = shared[F.shiftright(F.size(shared), 1)]
        in_place = _jaccard(placed(first, middle), placed(second, middle))
        are_empty = F.size(first) + F.size(second) == 0
        return F.when(F.size(shared) > 0, in_place).otherwise(are_empty.cast("double"))

    return let(F.array_intersect(first["code"], second["code"]), levelled)


def fingerprint_to_base64(fingerprint: Column) -> Column:
    """A fingerprint in Base64, with six bytes for each anchor.

    The first is its distance from the anchor before, and the others are the last five of its code.
    """

    def packed(anchors: Column) -> Column:
        def digits(anchor: Column, at: Column) -> Column:
            gap = anchor["position"] - F.coalesce(
                F.get(anchors, at - 1)["position"], F.lit(0)
            )
            code = anchor["code"].bitwiseAND((1 << _WRITTEN_CODE_BITS) - 1)
            return F.lpad(
                F.hex(F.shiftleft(gap.cast("long"), _WRITTEN_CODE_BITS) + code), 12, "0"
            )

        return F.unhex(F.array_join(F.transform(anchors, digits), ""))

    return F.replace(F.base64(let(fingerprint, packed)), F.lit("\r\n"))


def _jaccard(first: Column, second: Column) -> Column:
    def ratio(both: Column) -> Column:
        shared = F.array_intersect(both[0], both[1])
        either = F.array_union(both[0], both[1])
        return F.coalesce(F.try_divide(F.size(shared), F.size(either)), F.lit(1.0))

    return let(F.array(first, second), ratio)


def _anchor(position: Column, code: Column) -> Column:
    return F.struct(position.alias("position"), code.alias("code"))


def _add_offset(at: Column, offset: int) -> Column:
    return at + offset if offset else at
