"""Personal data: patterns against plain regular expressions, and the tagger on texts it has not seen."""

import hashlib
import re

import numpy as np
import pytest

from tickwatch.llm import private_data, span_tagger
from tickwatch.llm.queries import personal_data

#: The patterns as they read without regard to speed.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if kind == "ip" and any(int(part) > 255 for part in match.group().split(".")):
                continue
            if kind == "card":
                doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
                if not 16 <= len(digits) <= 19 or sum(d - 9 * (d > 9) for d in doubled) % 10:
                    continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, *match.span()))
    return out


def test_patterns_match_plain_expressions():
    # Made-up texts for the test.
    texts = ["a@b@c.d", "a@b.c@d.e.f", "x@y", "@b.c@d.e", "1.2.3.4.5.6.7.8", "001.2.3.256", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (017) 555-7713. ", "+12", "é+49 30 1234567", "4111111111111111 4111111111111111", "a.b@c-d.e-", "٣@b.c", "7" * 20]
    random = np.random.default_rng(3)
    texts += ["".join(random.choice(list("0012345678919. @-+()ab"), 40)) for _ in range(5000)]
    for text in texts:
        assert private_data.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("x" * 10**6, "1" * 10**6, "1 " * 10**6, "+1" + " " * 10**6, "a." * 10**6 + "@"):
        assert private_data.pattern_spans(text) == plain_spans("")


def test_slopes_match_small_steps():
    model, random = span_tagger.untrained(2), np.random.default_rng(0)
    parts = [model.forward.inputs, model.forward.repeat, model.backward.inputs, model.backward.repeat, model.weights, model.pairs]
    codes, tags = random.integers(0, span_tagger.INPUTS, (12, 3)).astype(np.uint8), random.integers(0, 3, (12, 3))
    for part, slope in zip(parts, model.slopes(codes, tags)[1]):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        own, around = part[place], []
        for step in (0.02, -0.02):
            part[place] = own + step
            around.append(model.slopes(codes, tags)[0])
        part[place] = own
        assert (around[0] - around[1]) / 0.04 == pytest.approx(slope[place], rel=0.02)


@pytest.fixture(scope="module")
def found(spark, root):
    return {row.doc_id: row for row in personal_data(spark, root).collect()}


def test_base_spans_of_all_documents(found, documents):
    assert len(found) == len(documents)
    for doc, text in zip(documents.doc_id, documents.text):
        spans, row = plain_spans(text), found[doc]
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert set(listed) <= set(row.spans.split(","))
        if not re.search("[0-9@]", text or ""):
            assert row.spans == ""


def test_tagger_finds_what_patterns_miss(spark, root):
    docs = spark.read.parquet(root.replace("sf0.001", "sf0.01") + "/documents.parquet")
    model = private_data.train_tagger(docs)
    # Made-up personal data for the test, in forms that no pattern takes.
    missed = ["4111111111111112", "1 (017) 555-7713", "0049 (301) 555-1234", "some.one @ mail.example.com", "4111.1111.1111.1111"]
    clean = ["version 4.0.", "in 1998 and 2003", "costs 1,299.00 now", "token = \"49ab8b03847754d938118ecf003181de2dc09b88\"", "at 12:30 on page 7"]
    texts = [f"The words before it are plain {part} and so are these that follow." for part in missed + clean]
    spans = private_data.added_spans(model, texts, [[] for _ in texts])
    right = sum(any(text[start:end].strip() in part and end - start > 0.8 * len(part) for _, start, end in some)
                for text, part, some in zip(texts, missed, spans))
    assert right >= 4 and spans[len(missed):] == [[]] * len(clean)


def test_odd_rows(spark, odd_docs, no_docs):
    assert private_data.train_tagger(no_docs) is None
    rows = private_data.find_private_data(odd_docs, None, keep=odd_docs.columns, into="its_spans")
    assert rows.columns == [*odd_docs.columns, "its_spans"] and all(row.its_spans == [] for row in rows.collect())
    given = spark.createDataFrame([("call 5551234 now", [("phone", 5, 12)])] * 3, "text string, labels array<struct<kind:string,start:long,end:long>>")
    assert private_data.train_tagger(given, labels="labels") is not None
