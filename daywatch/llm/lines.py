"""Removal of lines that stand elsewhere in the corpus, also slightly changed.

Case, digits and punctuation do not count.  Each line has a SimHash of its words and
short runs of letters.  Lines that share a few of its blocks meet in a bucket.  Where
letters are changed all over a line, few blocks and words stay whole, so that lines
also meet by some longer runs.  Those that agree in most bits are compared, and there
edit distance alone decides, unless they are already connected through others.  Lines are
then grouped, and the first one of a group stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.llm.columns import unused_name
from daywatch.llm.links import by_bucket, connected_groups, in_calls, possible_matches
from daywatch.llm.simhash import BLOCK_KEYS, MOST_DIFFERENT, bucket_names, different_bits, near_members, simhashes
from daywatch.llm.words import WORD_BASE, Words, chunks_of_words, joined_words, mix, ranged_hashes, repeats_in_row, split_scripts
from daywatch.runtime import stored

#: Letters (bytes) in the runs that count besides words.
RUN = 4
#: Buckets by longer runs, and letters in these.  A change in the middle of a line of fewer than SHORT_LINE
#: letters spoils most of its runs, so every other bucket of such lines has shorter ones.
RUN_KEYS, LONG_RUN, SHORT_RUN, SHORT_LINE = 6, 12, 6, 64
KEYS = BLOCK_KEYS + RUN_KEYS
#: Pairs of neighbouring characters are counted in so many slots.
PAIR_SLOTS = 512
#: Pairs of texts whose counts are compared at once, and characters that one call from Spark compares.
COMPARED, TASK_LETTERS = 4096, 4_000_000
#: Fewer pairs than these are compared one by one.
FEW_PAIRS = 128
#: One order of all runs for each of these buckets.
ORDERS = mix(np.arange(1, RUN_KEYS + 1, dtype=np.uint64)) | np.uint64(1)

#: Capitals become small letters, digits 0, and punctuation blanks; line feeds and bytes of other letters stay.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32
PLAIN[ord("A") : ord("Z") + 1] += 32
PLAIN[ord("0") : ord("9") + 1] = ord("0")


def _lines(words: Words) -> tuple[Words, np.ndarray, np.ndarray]:
    """The chunk's lines that have words, as rows of words, with the row and the number of each."""
    feeds = np.flatnonzero(words.data == 10)
    # Lines end at line feeds and at the ends of texts.
    stops = np.sort(np.concatenate([feeds, words.row_ends]), kind="stable")
    last = np.searchsorted(words.starts, stops)
    counts = np.diff(np.r_[0, np.searchsorted(feeds, words.row_ends)]) + 1
    row = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    some = last > np.r_[0, last[:-1]]
    return words._replace(bounds=np.r_[0, last[some]], row_ends=stops[some]), row[some], number[some]


def _contents(lines: Words) -> np.ndarray:
    return ranged_hashes(lines.hashes, lines.bounds[:-1], lines.bounds[1:], WORD_BASE).view(np.int64)


def _least_runs(four: np.ndarray, line: np.ndarray, first: np.ndarray, last: np.ndarray, instead: np.ndarray) -> np.ndarray:
    """For each order of runs the hash of each line's smallest one, one line a row, or what stands ``instead`` for lines shorter than a run.

    ``four`` has the four letters from each letter on, whose lines are given."""
    none = np.uint64(2**64 - 1)
    padded = np.r_[four, np.zeros(LONG_RUN, dtype=np.uint64)]
    room = last[line] - np.arange(len(line))
    short = (room >= SHORT_RUN) & ((last - first) < SHORT_LINE)[line]
    long = np.where(room >= LONG_RUN, mix(four + mix(padded[4:][: len(four)] + (padded[8:][: len(four)] << np.uint64(32)))), none)
    either = long.copy()
    either[short] = mix(four[short] + (padded[2:][: len(four)][short] << np.uint64(32)))
    keys = np.empty((len(first), RUN_KEYS), dtype=np.uint64)
    for n, order in enumerate(ORDERS):
        runs = either if n % 2 else long
        keys[:, n] = np.minimum.reduceat(np.where(runs == none, none, runs * order), first)
    return np.where(keys == none, instead[:, np.arange(RUN_KEYS) % instead.shape[1]], keys)


def _hashes(lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """(SimHash bits, buckets) of each line; words count by the root of their length, runs of letters once."""
    words = split_scripts(lines)
    word_line = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = np.flatnonzero((words.data != 32) & ((words.data < 9) | (words.data > 13)))
    last = np.searchsorted(inside, words.row_ends)
    first = np.r_[0, last[:-1]]
    size = last - first
    line = np.repeat(np.arange(len(size)), size)
    letters = np.r_[words.data[inside], np.zeros(RUN, dtype=np.uint8)].astype(np.uint64)
    four = sum(letters[n : n + len(line)] << np.uint64(8 * n) for n in range(RUN))
    whole = np.flatnonzero(last[line] - np.arange(len(line)) >= RUN)
    weight = np.concatenate([np.sqrt(words.ends - words.starts), np.ones(len(whole))])
    bits, blocks = simhashes(np.concatenate([word_line, line[whole]]), np.concatenate([words.hashes, mix(four[whole] + np.uint64(1))]), weight, len(size))
    blocks = blocks.astype(np.uint64)
    return bits, bucket_names(np.concatenate([blocks, _least_runs(four, line, first, last, blocks)], axis=1), size)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every line with words: its document and number, a hash of its content, its SimHash and buckets."""
    for batch in batches:
        for words in chunks_of_words(batch["text"], table=PLAIN):
            lines, row, number = _lines(words)
            if len(row):
                bits, keys = _hashes(lines)
                columns = {"doc": batch["doc"].take(pa.array(row + words.first_row)), "line": number.astype(np.int32), "id": _contents(lines), "bits": bits}
                yield pa.RecordBatch.from_pydict(columns | {f"key{n}": keys[:, n] for n in range(KEYS)})


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The plain text of each document's lines whose content is in its list ``wanted``."""
    for batch in batches:
        for words in chunks_of_words(batch["text"], table=PLAIN):
            lines, row, _ = _lines(words)
            contents = _contents(lines)
            wanted = batch["wanted"].slice(words.first_row, len(words.bounds) - 1)
            wanted_row = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
            keys = [mix(x.view(np.uint64) + mix(y.astype(np.uint64))) for x, y in ((contents, row), (wanted.flatten().to_numpy(zero_copy_only=False), wanted_row))]
            chosen = np.isin(keys[0], keys[1])
            chosen &= ~repeats_in_row(contents.view(np.uint64), row)[1]
            texts = joined_words(lines, np.repeat(chosen, np.diff(lines.bounds))).filter(pa.array(chosen))
            texts = texts.cast(pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict({"id": contents[chosen], "text": texts, "size": pc.utf8_length(texts)})


def _common_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str, b: str) -> int:
    """Fewest characters to insert, delete or replace; all rows of a column are worked on as the bits of whole numbers."""
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    end = _common_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = full, 0
    for y in b:
        same = where.get(y, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = (right << 1 | 1) & full, (left << 1) & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
    return distance


def _changed_words(a: str, b: str) -> int:
    """Characters of the words that differ between two texts with equally many: no fewer than their edit distance."""
    a, b = a.split(" "), b.split(" ")
    return sum(max(len(x), len(y)) for x, y in zip(a, b, strict=True) if x != y) if len(a) == len(b) else 1 << 60


def _pair_counts(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each pair of neighbouring characters occurs, by slot, one text a row; more than 255 count as these."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    slots = text[1:] * PAIR_SLOTS + (letters[:-1] * np.uint32(31) + letters[1:]) % PAIR_SLOTS
    counts = np.bincount(slots[text[1:] == text[:-1]], minlength=len(sizes) * PAIR_SLOTS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, PAIR_SLOTS)


def within_edits(three: np.ndarray, start: np.ndarray, size: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Whether so many edits make one text the other, for many pairs at once.

    ``three`` has the three letters from each place on, 21 bits each; ``start`` and
    ``size`` have a row for the first texts and one for the second.  With each further
    edit it is noted how far the first text can be matched on each diagonal, which is
    how many letters the second one is ahead."""
    found, left, edits = np.zeros(len(edits), dtype=bool), np.arange(len(edits)), edits.astype(np.int64)
    reach = np.full((len(edits), 1), -1, dtype=np.int64)
    for n in range(int(edits.max(initial=-1)) + 1):
        ahead, end = np.arange(-n, n + 1), size[1] - size[0]
        if n:
            reach = np.pad(reach, ((0, 0), (2, 2)), constant_values=-(1 << 40))
            reach = np.maximum(np.maximum(reach[:, 1:-1], reach[:, 2:]) + 1, reach[:, :-2])
        else:
            reach = reach + 1
        limit = np.minimum(size[0][:, None], size[1][:, None] - ahead)
        reach = np.minimum(reach, limit)
        # Diagonals from which the end is too far are not followed.
        place = np.flatnonzero((reach < limit) & (reach >= 0) & (np.abs(ahead - end[:, None]) <= (edits - n)[:, None]))
        pair, column = np.divmod(place, 2 * n + 1)
        i, most = reach.ravel()[place], limit.ravel()[place]
        one, two = start[0][pair], start[1][pair] + column - n
        while len(place):
            other = three[one + i] ^ three[two + i]
            same = (other & ((1 << 21) - 1) == 0).astype(np.int64) + (other & ((1 << 42) - 1) == 0) + (other == 0)
            i = np.minimum(i + same, most)
            reach.ravel()[place] = i
            more = np.flatnonzero((same == 3) & (i < most))
            place, i, most, one, two = place[more], i[more], most[more], one[more], two[more]
        done = np.abs(end) <= n
        done[done] = reach[done, end[done] + n] == size[0][done]
        found[left[done]] = True
        keep = ~done & (edits > n)
        reach, start, size, edits, left = reach[keep], start[:, keep], size[:, keep], edits[keep], left[keep]
        if not len(left):
            break
    return found


def _root(group: np.ndarray, member: int) -> int:
    while group[member] != member:
        member = group[member]
    return member


def _links(least: float):
    """Links that connect all texts of a bucket that differ in at most ``1 - least`` of the longer one's characters, directly or through others."""

    def links(table: pa.Table) -> pa.Table:
        table, cuts = by_bucket(table)
        # A text may stand in several buckets.
        ids, place, text = np.unique(table["id"].to_numpy(), return_index=True, return_inverse=True)
        texts, bits = table["text"].take(pa.array(place)).to_pylist(), table["bits"].to_numpy()[place]
        sizes = np.array([len(x) for x in texts])
        starts = np.cumsum(sizes) - sizes
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        padded = np.r_[letters, 0, 0, 0].astype(np.int64)
        three = padded[:-2] | padded[1:-1] << 21 | padded[2:] << 42
        counts, group, found, apart = _pair_counts(letters, sizes), np.arange(len(ids)), [], set()

        def join(x: int, y: int) -> None:
            low, high = sorted((_root(group, x), _root(group, y)))
            if low != high:
                group[high] = low
                found.append((x, y))

        first, last = np.arange(len(text)), np.repeat(cuts[1:], np.diff(cuts))
        for step in range(1, int(np.diff(cuts).max())):
            first = first[first + step < last[first]]
            a, b = np.sort([text[first], text[first + step]], axis=0)
            # Texts already connected are not compared again.
            some = (group[a] != group[b]) & (different_bits(bits[a], bits[b]) <= MOST_DIFFERENT)
            a, b = a[some], b[some]
            most = (1 - least) * np.maximum(sizes[a], sizes[b]) + 1e-9
            for start in range(0, len(a), COMPARED):
                one, other, edits = (x[start : start + COMPARED] for x in (a, b, most))
                # An edit changes two pairs of neighbours, which are then missing here and there.
                missing = (np.maximum(counts[one], counts[other]) - np.minimum(counts[one], counts[other])).sum(axis=1, dtype=np.int64)
                possible = (missing <= 4 * edits) & (np.abs(sizes[one] - sizes[other]) <= edits)
                unsure = []
                for x, y, n in zip(one[possible].tolist(), other[possible].tolist(), edits[possible].tolist(), strict=True):
                    if _root(group, x) == _root(group, y) or (x, y) in apart:
                        continue
                    if _changed_words(texts[x], texts[y]) <= n:
                        join(x, y)
                    else:
                        unsure.append((x, y))
                if len(unsure) < FEW_PAIRS:
                    near = [edit_distance(texts[x], texts[y]) <= (1 - least) * max(sizes[x], sizes[y]) + 1e-9 for x, y in unsure]
                else:
                    both = np.array(unsure).T
                    near = within_edits(three, starts[both], sizes[both], (1 - least) * sizes[both].max(axis=0) + 1e-9)
                for pair, alike in zip(unsure, near, strict=True):
                    if alike:
                        join(*pair)
                    else:
                        apart.add(pair)
            while (group[group] != group).any():
                group = group[group]
        pairs = ids[np.array(found, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return links


def near_lines(lines: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect contents that are nearly equal, directly or through others.

    ``lines`` are described by ``_described``; ``texts`` has ``doc`` and ``text``."""
    hashes = [F.first(name).alias(name) for name in ("bits", *(f"key{n}" for n in range(KEYS)))]
    members = stored(near_members(lines.groupBy("id").agg(*hashes), KEYS))
    # Of each content one document tells the text.
    places = lines.select("id", "doc").join(members.select("id").distinct(), "id").groupBy("id").agg(F.min("doc").alias("doc"))
    places = stored(places.groupBy("doc").agg(F.collect_list("id").alias("wanted")))
    read = possible_matches(texts, "doc", places.select(F.col("doc").alias("id"))).join(places, "doc")
    read = stored(read.select("text", "wanted").mapInArrow(_wanted_lines, "id long, text string, size int"))
    # Texts follow once it is known which calls compare them.
    dealt = in_calls(members.join(read.select("id", "size"), "id"), "size", TASK_LETTERS)
    return dealt.join(read.select("id", "text"), "id").groupBy("call").applyInArrow(_links(least), "a long, b long").distinct()


def _gone(lines: DataFrame, links: DataFrame) -> DataFrame:
    """(doc, gone): the numbers of each document's lines that stand earlier."""
    groups = connected_groups(links).select(F.col("node").alias("id"), "group")
    contents = lines.groupBy("id").agg(F.min("doc").alias("first"), F.count("*").alias("n")).join(groups, "id", "left")
    contents = stored(contents.where("n > 1 or group is not null").select("id", F.coalesce("group", "id").alias("group"), "first"))
    firsts = contents.groupBy("group").agg(F.min("first").alias("first"))
    repeated = lines.select("doc", "line", "id").join(contents.select("id", "group"), "id").groupBy("doc", "group").agg(F.sort_array(F.collect_list("line")).alias("held"))
    # In the first document the first line of the group stays.
    held = F.when(F.col("doc") == F.col("first"), F.slice("held", 2, F.size("held"))).otherwise(F.col("held"))
    return repeated.join(firsts, "group").groupBy("doc").agg(F.flatten(F.collect_list(held)).alias("gone")).where("size(gone) > 0")


def drop_repeated_lines(docs: DataFrame, *, least: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines that stand, equal or nearly so, earlier in the corpus.

    Lines are parted by line feeds; the earlier one is in the document with the
    smaller id, or further up.  Near lines differ in at most ``1 - least`` of their
    characters; most with a few changed words are found, fewer of those with letters
    changed all over.  Lines without a letter or digit stay.  Adds ``lines`` and
    ``removed_lines``, replacing columns of these names.  A document may become
    empty; null texts stay null and have no lines.  ``id_col`` must hold whole
    numbers without repeats."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    keys = ", ".join(f"key{n} int" for n in range(KEYS))
    lines = stored(texts.mapInArrow(_described, f"doc long, line int, id long, bits long, {keys}"))
    doc, gone, split = (unused_name(docs, name) for name in ("_doc", "_gone", "_split"))
    found = stored(_gone(lines, near_lines(lines, texts, least)).select(F.col("doc").alias(doc), F.col("gone").alias(gone)))
    ids = found.select(F.col(doc).alias("id"))
    feeds = F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit("\n"), F.lit("")))
    whole = possible_matches(docs, id_col, ids, "left_anti").withColumns({"lines": F.coalesce(feeds + 1, F.lit(0)), "removed_lines": F.lit(0)})
    cut = possible_matches(docs, id_col, ids).join(found, F.col(id_col) == F.col(doc), "left").withColumn(split, F.split(text_col, "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    rest = F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n")
    cut = cut.withColumns(
        {
            text_col: F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(rest),
            "lines": F.coalesce(F.size(split), F.lit(0)),
            "removed_lines": F.coalesce(F.size(gone), F.lit(0)),
        }
    )
    return cut.drop(doc, gone, split).unionByName(whole)
