"""The filter audit against running every order of the filters on small made-up documents."""

import random
from itertools import permutations

from vitrine.llm.filter_audit import FILTERS, audit_filters, judge_documents

SEPARATORS = " \t\n\x0b\x0c\r"


def _fails(doc, smaller):
    text = doc["text"] or ""
    for mark in SEPARATORS:
        text = text.replace(mark, " ")
    words = [w for w in text.split(" ") if w]
    text = doc["text"] or ""
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any(doc["doc_id"] is not None and o["doc_id"] is not None and o["doc_id"] < doc["doc_id"]
                     and (o["text"] or "") == text for o in smaller)}


def _brute_force(docs, labels):
    good = {d for d, quality, _ in labels if quality == 1 and d is not None}
    toxic = {d for d, _, toxic in labels if toxic == 1 and d is not None}
    out = {}
    for part in {d["lang"] or "" for d in docs}:
        own = [(d["doc_id"], _fails(d, docs)) for d in docs if (d["lang"] or "") == part]
        total = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                removed = [d for d, fails in left if fails[name]]
                left = [(d, fails) for d, fails in left if not fails[name]]
                total[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(f[name] for _, f in own) - len(removed),
                    sum(f[name] and sum(f.values()) == 1 for _, f in own),
                    sum(d in good for d in removed), sum(d in toxic for d in removed)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_every_order_and_step_matches_running_the_filters(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "Über ÄÖ x"]
    for _ in range(40):
        count = rng.choice([3, 199, 200, 201, 400])
        pool = [f"w{i}" for i in range(rng.choice([count // 2 - 1, count // 2, count]) or 1)]
        words = (pool * count)[:count]
        if rng.random() < 0.4:
            words[0] += rng.choice(["#", "|", "§", "A" * 60])
        texts.append(rng.choice(SEPARATORS).join(words))
    docs = [{"doc_id": i, "text": rng.choice(texts), "lang": rng.choice(["en", "de", None])} for i in range(150)]
    docs += [docs[7], docs[7], {"doc_id": None, "text": texts[5], "lang": "en"}]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    labels += [(900, 1, 1), (None, 1, 1)]
    judged = judge_documents(
        spark.createDataFrame([(d["doc_id"], d["text"], d["lang"], "x") for d in docs],
                              "doc_id long, text string, lang string, failed string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in audit_filters(judged).collect()}
    assert found == _brute_force(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(judge_documents(docs, labels)).count() == 0
