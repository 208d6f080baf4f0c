"""Secret spans against Python's regular expressions. All secrets are made up."""

import random
import re

from cardpulse.llm import secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def expected(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans)


def test_spans_and_redaction(spark):
    rng = random.Random(3)
    parts = ["token=", "Secret : '", "api_key\": \"", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", " ", "é🙂", "\n", "x.y", "=", "password", "abcdefghijklm"]
    texts = ["", None, "token=token : abcdefghijklmno"] + ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.with_spans(docs, [0.0] * secrets.STATES**2)
    for r in found.withColumn("clean", secrets.redact(found["text"], found["secrets"])).collect():
        spans = expected(r["text"] or "")
        assert [tuple(s) for s in r["secrets"]] == spans, r["text"]
        clean, at = "", 0
        for start, _, end, _ in spans:
            if start >= at:
                clean += r["text"][at:start] + secrets.MARK
            at = max(at, end)
        assert r["clean"] == (None if r["text"] is None else clean + r["text"][at:])


def test_random_strings_are_told_from_identifiers(spark):
    words = "the customer account service handler returns every pending transaction request for further validation".split()
    texts = [" ".join(random.Random(i).choices(words, k=60)) for i in range(50)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    ratios = secrets.train(secrets.samples(docs))
    odd = spark.createDataFrame([("see customer_account_service_handler or uQ7xK2mZp9Lw4Rt8VbN3cY6d",)], "text string")
    spans = secrets.with_spans(odd, ratios).first()["secrets"]
    assert [(s["kind"], s["start"]) for s in spans] == [("random", 40)]
    assert secrets.train(secrets.samples(docs.limit(0))) == [0.0] * secrets.STATES**2


def test_a_known_part_does_not_hide_the_rest_of_a_token(spark):
    digits, rest = "1784140582230491", "uQ7xK2mZp9Lw4Rt8VbN3cY6dHs5Gf1Jk0TaXeWqz"  # made up for the test
    words = "the customer account service handler returns every pending transaction request for further validation".split()
    docs = spark.createDataFrame([(" ".join(random.Random(i).choices(words, k=60)),) for i in range(50)], "text string")
    texts = spark.createDataFrame([(f"use {digits}-{rest} here",), (f"use {digits}{digits} here",)], "text string")
    found = secrets.with_spans(texts, secrets.train(secrets.samples(docs)))
    whole, known = found.withColumn("clean", secrets.redact(found["text"], found["secrets"])).collect()
    assert whole["clean"] == known["clean"] == "use [SECRET] here"
    assert [s["kind"] for s in whole["secrets"]] == ["hex", "random"] and [s["kind"] for s in known["secrets"]] == ["hex"]
