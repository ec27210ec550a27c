"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find what is written by the book. A character-level tagger (:mod:`tickwatch.llm.span_tagger`),
trained on labelled spans, adds what they miss: a card number with a mistyped digit, two numbers
that run together, a phone number without its plus sign. Added spans never touch those of the patterns.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tickwatch.llm.span_tagger import WIDTH, SpanTagger, encoded, spans_of, train, window_starts
from tickwatch.llm.words import in_small_batches

KINDS = ("email", "ip", "card", "phone")
#: What the patterns of each kind match from its first fixed character on; none can take more than linear time.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Every span of these kinds holds a digit or an at sign.
MARK = re.compile("[0-9@]")
DIGITS = re.compile("[0-9]")
#: Digits that make a number of each kind, whatever stands between them.
LENGTHS = {"card": (15, 19), "phone": (8, 15), "ip": (4, 12)}
#: Texts and windows that training looks at, about and at most.
MOST_TEXTS, MOST_WINDOWS = 20_000, 8_000

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    last = 0
    for match in AT_DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            last = match.end()
            yield "email", start, last


def pattern_spans(text: str, strict: bool = True) -> list[Span]:
    """What the patterns find, by kind and place; unless ``strict``, card numbers with a wrong check digit as well."""
    found = list(emails(text)) if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part := number.lstrip("0")) <= 3 and int(part or 0) <= 255 for number in match.group().split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and (luhn(digits) or not strict):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c in "0123456789" for c in match.group()) <= 15:
            found.append(("phone", *match.span()))
    return found


def plausible(kind: str, span: str) -> bool:
    """Whether a tagged span can be what the tagger takes it for."""
    if kind == "email":
        local, _, domain = span.partition("@")
        return len(local.strip()) > 0 and "." in domain.strip(" .")
    low, high = LENGTHS[kind]
    return low <= len(DIGITS.findall(span)) <= high and (kind != "ip" or len(re.findall("[0-9]+", span)) == 4)


def added_spans(model: SpanTagger, texts: Sequence[str], known: Sequence[list[Span]]) -> list[list[Span]]:
    """What the tagger finds in each text apart from the ``known`` spans."""
    marks = [np.array([match.start() for match in MARK.finditer(text)]) for text in texts]
    found = spans_of(model, [(encoded(text), mark) for text, mark in zip(texts, marks)])
    out = []
    for text, spans, taken in zip(texts, found, known):
        free, added, last = sorted((start, end) for _, start, end in taken), [], 0
        at = 0
        for number, start, end in spans:
            while end > start and text[end - 1] in " .,;:\n":
                end -= 1
            while start < end and text[start] in " .,;:\n":
                start += 1
            while at < len(free) and free[at][1] <= start:
                at += 1
            clear = start >= last and (at == len(free) or free[at][0] >= end)
            if clear and plausible(KINDS[number - 1], text[start:end]):
                added.append((KINDS[number - 1], start, end))
                last = end
        out.append(added)
    return out


def disguised(text: str, spans: list[Span], random: np.random.Generator) -> tuple[str, list[Span]]:
    """A text with its labelled spans written in ways that the patterns do not know."""
    parts, moved, last, length = [], [], 0, 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start < last:
            continue
        span, way = text[start:end], int(random.integers(0, 3))
        if kind == "email":
            span = span.replace("@", ("@", " @ ", "@ ")[way])
        elif kind == "ip":
            span = span.replace(".", (".", "[.]", " . ")[way])
        elif kind == "phone":
            span = (span, span.lstrip("+"), "00" + span.lstrip("+"))[way]
        elif way:
            digits = "".join(DIGITS.findall(span))
            span = "./"[way - 1].join(digits[i:i + 4] for i in range(0, len(digits), 4))
        parts += [text[last:start], span]
        begin = length + start - last
        length, last = begin + len(span), end
        moved.append((kind, begin, length))
    return "".join([*parts, text[last:]]), moved


def labelled_windows(text: str, spans: list[Span]) -> Iterator[tuple[bytes, bytes]]:
    """Codes and tags of the windows of a text that hold digits or at signs."""
    codes, tags = encoded(text), np.zeros(len(text), np.uint8)
    for kind, start, end in spans:
        tags[start:end] = KINDS.index(kind) + 1
    for start in window_starts(len(text), [match.start() for match in MARK.finditer(text)]):
        before = max(0, -start)
        window = [np.pad(row[max(0, start):start + WIDTH], (before, max(0, start + WIDTH - len(row)))) for row in (codes, tags)]
        yield tuple(row.tobytes() for row in window)


def train_tagger(texts: DataFrame, text: str = "text", labels: str | None = None,
                 most_texts: int = MOST_TEXTS, most_windows: int = MOST_WINDOWS) -> SpanTagger | None:
    """Fit the tagger to labelled spans of a sample of texts; None if there are none.

    ``labels`` names a column of ``kind``, ``start`` and ``end``; without it, the patterns label what they find, card numbers with a wrong
    check digit too. The sample has about ``most_texts`` texts and at most ``most_windows`` windows, those whose hashes are least. Each
    text is learned as it is and with its spans disguised. Training runs in one task.
    """
    share = max(1, math.ceil(texts.count() / most_texts))
    rows = texts.filter(F.col(text).rlike("[0-9@]") & (F.pmod(F.xxhash64(text), F.lit(share)) == 0))
    own = F.lit(None).cast("array<struct<kind:string,start:long,end:long>>") if labels is None else F.col(labels)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for content, given in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spans = pattern_spans(content, False) if given is None else [(s["kind"], s["start"], s["end"]) for s in given]
                out += labelled_windows(content, spans)
                if spans:
                    out += labelled_windows(*disguised(content, spans, np.random.default_rng(len(content))))
            yield pa.record_batch([pa.array(column, pa.binary()) for column in (zip(*out) if out else ([], []))], ["codes", "tags"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, tags = ([np.frombuffer(value, np.uint8) for batch in held for value in batch.column(i).to_pylist()]
                       for i, held in enumerate([list(batches)] * 2))
        if codes and any(row.any() for row in tags):
            yield pa.record_batch([pa.array([pickle.dumps(train(np.stack(codes), np.stack(tags), len(KINDS)))])], ["model"])

    found = in_small_batches(rows.select(F.col(text).alias("content"), own.alias("given"))).mapInArrow(windows, "codes binary, tags binary")
    order = [F.xxhash64("codes"), "codes", "tags"]
    sample = found.distinct().orderBy(*order).limit(most_windows).coalesce(1).sortWithinPartitions(*order)
    model = sample.mapInArrow(learn, "model binary").first()
    return model and pickle.loads(model.model)


def find_private_data(docs: DataFrame, model: SpanTagger | None, text: str = "text", keep: Sequence[str] = ("doc_id",), into: str = "spans") -> DataFrame:
    """The columns ``keep`` of every document, and its personal data as an array of ``kind``, ``start``, ``end`` and ``added``.

    Places count code points from 0, the end not included. Spans are sorted by kind as in ``KINDS``, then by start; ``added`` ones come from
    the ``model``. Whole texts are read; a null text is an empty one, without spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select(*keep, F.col(text).alias("_".join(["text", *keep])))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            marked = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
            contents = texts.take(pa.array(marked)).to_pylist()
            known = [pattern_spans(content) for content in contents]
            added = added_spans(shared.value, contents, known) if shared.value else [[] for _ in known]
            spans = [[] for _ in range(len(texts))]
            for row, old, new in zip(marked, known, added):
                both = [(*span, False) for span in old] + [(*span, True) for span in new]
                spans[row] = [dict(zip(("kind", "start", "end", "added"), span)) for span in sorted(both, key=lambda s: (KINDS.index(s[0]), s[1]))]
            kept = [batch.column(i) for i in range(len(keep))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())]))
            yield pa.record_batch([*kept, pa.array(spans, kind)], schema=pa.schema(
                [*[batch.schema.field(i) for i in range(len(keep))], pa.field(into, kind)]))

    found = ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long").add("added", "boolean"))
    return in_small_batches(chosen).mapInArrow(find, StructType([*[docs.schema[name] for name in keep], StructField(into, found)]))
