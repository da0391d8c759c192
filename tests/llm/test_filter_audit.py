"""The audit of filter orders against running every order; all texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from tickstats.llm.filter_audit import audit_filter_orders, document_failures, removal_intervals

SCHEMA = "doc_id long, text string, lang string, id string, failed int, part string"  # the last three clash with names that the audit uses


def failing(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}
    return {k for k, failed in found.items() if failed}


def run_every_order(docs, labels):
    least = {}
    for i, text, _ in docs:
        least[text or ""] = min(i, least.get(text or "", i))
    rows = [(lang or "", failing(text or "", least[text or ""] < i), *labels.get(i, (0, 0))) for i, text, lang in docs]
    out = {}
    for part in {r[0] for r in rows}:
        own, lost = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                lost[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == {f} for r in own),
                                                   sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(lost[order[step - 1]])
    return out


def test_equals_running_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "A" * 50, *(" ".join(rng.choice(["Wort", "mot", "X#", "été"]) + str(rng.randrange(rng.choice([5, 400]))) for _ in range(rng.choice([20, 99, 100, 160])))
                                         for _ in range(30))]
    docs = [(i, rng.choice(texts), rng.choice(["en", "fr", "", None])) for i in range(150)] + [(7, "again", "en")] * 2
    docs = [d for d in docs if d[0] != 7 or d[1] == "again"]
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(0, 150, 2)}
    found = audit_filter_orders(document_failures(spark.createDataFrame([(*d, "x", 1, "y") for d in docs], SCHEMA),
                                                  spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")), "ABCDE")
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == run_every_order(docs, labels)


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filter_orders(document_failures(spark.createDataFrame([], SCHEMA), labels), "ABCDE").isEmpty()


def test_every_failing_set_is_removed_once_in_every_order():
    for failed in range(1, 8):
        removals = Counter(rank for f, _, _, first, end in removal_intervals("ABC") if f == failed for rank in range(first, end))
        assert removals == dict.fromkeys(range(6), 1)
