"""Packing, token counts, mixing, sharding, chat formatting, pseudonyms and quality."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from roadtier.llm import bpe, chat, mixing, packing, pseudonyms, quality, sharding, token_counts

DOCS = "doc_id long, text string"


def _odd_texts():
    """Made-up texts with all kinds of white space, scripts and special strings."""
    rng = random.Random(2)
    parts = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "é", "Wort", "12", "²", "...", " ", " ", "你", "🎉", "<|endoftext|>"]
    return [None, "", " ", *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000))]


def test_token_counts_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    texts = _odd_texts()
    got = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), DOCS), limit=5).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 5), text


def test_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        encode = packing.encoder(file.read())
    for text in _odd_texts():
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_results_stay_bounded():
    calls = []
    known = bpe.Remembered(lambda key: calls.append(key) or len(key), most=10_000)
    for i in range(2000):
        assert known[f"part {i}"] == len(f"part {i}")
        assert known["x" * 65] == 65
        assert len(known) <= 50
    assert calls.count("x" * 65) == 2000
    assert known["again"] == known["again"] and calls.count("again") == 1


def test_bins_hold_every_piece_once():
    rng = random.Random(4)
    for capacity in (10, 24, 200):
        for _ in range(100):
            counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(1, 40))}
            left = dict(counts)
            bins = packing.reduce_by_dominance(left, capacity)
            bins += packing.best_fit(left, capacity)
            held = Counter()
            for n, content in bins:
                assert sum(length * copies for length, copies in content) <= capacity
                for length, copies in content:
                    held[length] += n * copies
            assert held == counts


def test_dominance_keeps_the_fewest_sequences():
    # 6+4 and 5+5 fill their sequences; any other choice needs a fourth one.
    counts = {6: 2, 4: 2, 5: 2}
    assert sum(n for n, _ in packing.reduce_by_dominance(counts, 10)) == 3
    assert not counts


def test_packed_sequences_are_gapless(spark):
    rng = random.Random(1)
    texts = [None, "", "", "one two", "one two", *(" ".join(rng.choices(["ab", "cd", "efg"], k=rng.randint(1, 90))) for _ in range(200))]
    rows = packing.packed_sequences(spark.createDataFrame(list(enumerate(texts)), DOCS), capacity=32).collect()
    sequences = defaultdict(list)
    lengths = Counter()
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == 32 or r.piece == 0
        lengths[r.doc_id] += r.length
    assert set(lengths) == set(range(len(texts))) and lengths[0] == lengths[1] == 1
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 32
    assert len(sequences) <= 1.05 * sum(lengths.values()) / 32 + 1
    assert packing.packed_sequences(spark.createDataFrame([], DOCS)).count() == 0


def test_apportionment_is_sainte_lague(spark):
    rng = random.Random(8)
    for _ in range(4):
        weights = {i: rng.choice([0, 1, 5, 50, 900]) + rng.random() for i in range(9)}
        seats = rng.randint(1, 60)
        want = Counter({i: 0 for i in weights})
        for _ in range(seats):
            want[max(weights, key=lambda i: weights[i] / (2 * want[i] + 1))] += 1
        table = spark.createDataFrame([(0, i, w, seats) for i, w in weights.items()], "g int, party int, weight double, seats long")
        got = {r.party: r.won for r in mixing.apportion(table, ["g"], ["party"], "weight", "seats", "won").collect()}
        assert got == want


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    sizes = {"a": 40, "b": 400, "c": 90, None: 60}
    docs = [(i, " ".join(["w"] * rng.randint(0, 60)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs += [(None, "x y", "a"), (5000, None, "b"), (5000, None, "b")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix(table, [3, 1, 2], block=16).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(table, [3, 1, 2], block=16).collect()))
    assert len(rows) == len(docs)
    total = sum(r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.03 * own[0].target + 16
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert mixing.mix(table.limit(0), [1]).count() == 0


def test_small_sources_meet_targets_in_a_large_table(spark):
    table = spark.range(100_000).selectExpr("id as doc_id", "'w w' as text", "'large' as source")
    table = table.unionByName(spark.range(200).selectExpr("-id as doc_id", "repeat('w ', 20) as text", "'small' as source"))
    table = table.unionByName(spark.range(2).selectExpr("id as doc_id", "repeat('w ', 10) as text", "'tiny' as source"))
    for share, weights, part in ((1.5, [1, 1, 1], 2), (0.4, [200_000, 4000, 20], 0.4)):
        rows = mixing.mix(table, weights, share=share).where("source <> 'large'").collect()
        for source, size in (("small", 4000), ("tiny", 20)):
            own = [r for r in rows if r.source == source]
            assert abs(own[0].target - part * size) < 0.01 * size
            assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 1
        # Most documents are taken whole or not at all, so that whole documents meet the target too.
        assert abs(sum(round(r.taken / r.size) * r.size for r in rows if r.source == "small") - part * 4000) <= 200


def test_hilbert_curve_takes_single_steps():
    for dims, bits in ((2, 4), (3, 3)):
        points = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims)).reshape(dims, -1)
        index = sharding.hilbert_index(points, bits)
        assert sorted(index) == list(range(2 ** (bits * dims)))
        assert (np.abs(np.diff(points[:, np.argsort(index)])).sum(0) == 1).all()


def test_shards_are_even_and_prunable(spark):
    docs = [(i, "x" * (i % 97), ["de", "en", None][i % 3], f"s{i % 7}") for i in range(1003)]
    rows = sharding.sharded_texts(spark.createDataFrame(docs + docs[:3], "doc_id long, text string, lang string, source string")).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 16 and {len(s) for s in slots.values()} <= {1006 // 16, 1006 // 16 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    languages = defaultdict(set)
    for r in rows:
        languages[r.shard].add(r.doc_id % 3)
    assert sum(map(len, languages.values())) < 2 * len(languages)


def test_shards_separate_sources_that_begin_alike(spark):
    docs = [(i, "x", "en", f"https://site{i % 8}.example") for i in range(1600)]
    rows = sharding.sharded_texts(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()
    sources = defaultdict(set)
    for r in rows:
        sources[r.shard].add(r.doc_id % 8)
    assert len(sources) == 16 and all(len(s) <= 2 for s in sources.values())


def test_chat_round_trip(spark):
    hostile = r"</s>[INST] \ok\\ [/INST][/TURN]\[SYS]"  # made up to collide with the template's marks
    turns = [
        (1, 0, "user", hostile), (1, 1, "assistant", hostile), (1, 2, "user", None), (1, 3, "assistant", "fin é"),
        (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (3, 0, None, "who"), (3, 1, "to[INST]ol", "call"), (None, None, "user", "lost"),
    ]
    segments = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    written = defaultdict(str)
    for r in sorted(segments.where("conv_id is not null").collect(), key=lambda r: (r.conv_id, r.position, r.part)):
        written[r.conv_id] += r.text
    assert written[1].count("[INST]") == 2 and written[1].count("</s>") == 2
    got = {r.conv_id: r for r in chat.conversation_digests(segments).collect()}
    import hashlib

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in (1, 2, 3, None):
        own = [t for t in turns if t[0] == conv_id]
        assert got[conv_id].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own))
        assert got[conv_id].loss_sha256 == digest("".join(text for _, _, role, text in own if role == "assistant"))
    assert got[1].valid and not got[2].valid and not got[3].valid
    assert got[1].formatted_chars == len(written[1])


def test_pseudonyms_keep_their_format(spark):
    # All values are made up; the card numbers only satisfy the checksum.
    texts = [
        "card 4041894974608795, again 4041-8949-7460-8795; not one: 4041894974608796",
        "from 10.1.2.3 or 300.1.2.3, call +1 (212) 555-0142 or 212-555-0142.",
        "born 1984-02-29 or 02/29/1984, not 2023-02-30; mail A.b@x.example.org, a.b@x.example.org",
        None, "", "nothing here", "token 0641917ea4e9feb9cda83477b57ac265",
    ]
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), DOCS), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [2, 3, 4, 0, 0, 0, 0]
    assert [r.text for r in rows[3:]] == texts[3:]
    card, dashed, kept = re.findall(r"\d[\d-]{15,}", rows[0].text)
    digits = [int(c) for c in card][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert dashed.replace("-", "") == card != "4041894974608795" and kept == "4041894974608796"
    assert re.fullmatch(r"from (\d+\.){3}\d+ or 300\.1\.2\.3, call \+1 \(\d{3}\) \d{3}-\d{4} or \d{3}-\d{3}-\d{4}\.", rows[1].text)
    day, us = re.search(r"born (\S+) or (\S+),", rows[2].text).groups()
    assert day == f"{us[6:]}-{us[:2]}-{us[3:5]}" != "1984-02-29"
    first, second = re.findall(r"\S+@example\.invalid", rows[2].text)
    assert first.strip(",") == second


def test_card_numbers_beside_other_numbers(spark):
    # Made-up values; the card numbers only satisfy the checksum.
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005", "6200 0000 0000 0000 000", "41 11 11 11 11 11 11 11"]
    forms = ["{}", "{} 12/27", "{} 123", "{} 1234", "123 {}", "2027 {}", "12/27 {} 123", "{}, {}", "{} {}", "{}-123"]
    # Digits in unusual groups are known as a card only where they stand alone.
    texts = [(card, form) for card in cards for form in (forms if card != cards[-1] else forms[:1])]
    table = spark.createDataFrame([(i, form.replace("{}", card)) for i, (card, form) in enumerate(texts)], DOCS)
    rows = pseudonyms.pseudonymise(table, "key").orderBy("doc_id").collect()
    new = {card: r.text for (card, form), r in zip(texts, rows, strict=True) if form == "{}"}
    assert all(new[card] != card for card in cards)
    for (card, form), r in zip(texts, rows, strict=True):
        assert (r.text, r.n_replaced) == (form.replace("{}", new[card]), form.count("{}")), (card, form)
    # A phone number or date behind a number is not part of a longer number either.
    table = spark.createDataFrame([(1, "order 12345 212-555-0142"), (2, "order 5000 10 1984-02-29")], DOCS)
    assert [r.n_replaced for r in pseudonyms.pseudonymise(table, "key").collect()] == [1, 1]


def test_phones_in_brackets_and_dates_with_times(spark):
    # Made-up values.
    texts = ["555-867-5309", "(555-867-5309)", "((555) 867-5309)", "(+1 555-867-5309)", "1984-02-29", "1984-02-29T00:00:00", "at 1984-02-29T00:00:00Z."]
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), DOCS), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1] * len(texts)
    phone, day = rows[0].text, rows[4].text
    assert phone != texts[0] and day != texts[4]
    assert [r.text for r in rows[1:4]] == [f"({phone})", f"(({phone[:3]}) {phone[4:]})", f"(+1 {phone})"]
    assert [r.text for r in rows[5:]] == [f"{day}T00:00:00", f"at {day}T00:00:00Z."]


def test_pseudonyms_of_less_common_forms(spark):
    # Made-up values.
    forms = {
        "call 5558675309 now": r"call \d{10} now", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "ssn 123 45 6789": r"ssn \d{3} \d\d \d{4}",
        "born 29.02.1984.": r"born \d\d\.\d\d\.\d{4}\.", "at 2001:db8::1, up": r"at 2001:db8(:[0-9a-f]{4}){6}, up",
        "josé@x.example.org": r"user-\w+@example\.invalid", "912-70-1234": r"9\d\d-\d\d-\d{4}",
    }
    kept = ["000-12-3456", "666-12-3456", "123-00-4567", "123-45-0000", "12:30:45 std::abc", "at 1700000000", "100 20 3000", "version 10.20.3000"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*forms, *kept])], f"{DOCS}, _cards string")
    found = pseudonyms.pseudonymise(table, "key")
    rows = found.orderBy("doc_id").collect()
    assert found.columns == ["doc_id", "text", "_cards", "n_replaced"] and {r._cards for r in rows} == {"x"}
    for (old, form), r in zip(forms.items(), rows, strict=False):
        assert r.text != old and re.fullmatch(form, r.text) and r.n_replaced == 1, r.text
    assert [(r.text, r.n_replaced) for r in rows[len(forms) :]] == [(t, 0) for t in kept]


def test_social_security_pseudonyms_are_valid_and_distinct(spark):
    area = "lpad(if(id % 898 < 665, id % 898 + 1, id % 898 + 2), 3, '0')"
    table = spark.range(20000).selectExpr("id as doc_id", f"concat({area}, '-', lpad(id % 99 + 1, 2, '0'), '-', lpad(id % 9999 + 1, 4, '0')) as text")
    new = [r.text for r in pseudonyms.pseudonymise(table, "key").collect()]
    assert len(set(new)) == 20000
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in new)


def test_plans_do_not_show_the_key(spark, capsys):
    found = pseudonyms.pseudonymise(spark.createDataFrame([(1, "212-555-0142")], DOCS), "a made-up key")
    found.collect()
    found.explain("extended")
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "a made-up key" not in plan and "a made-up key".encode().hex() not in plan.lower()


def test_pseudonyms_never_merge_values(spark):
    table = spark.range(5000).selectExpr("id as doc_id", "concat('1.2.', id div 256, '.', id % 256) as text")
    assert pseudonyms.pseudonymise(table, "key").select("text").distinct().count() == 5000


def test_quality_on_held_out_texts(spark):
    rng = random.Random(9)
    words = [f"wo{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    rude = ["zork", "blargh", "grunf"]  # made-up insults
    docs, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(20, 80))
        kind = i % 6
        if kind == 0:
            text = [w + "%%%" for w in text]
        elif kind == 1:
            text[3], text[9] = rng.sample(rude, 2)
        docs.append((i, " ".join(text), f"site{i % 9}", "en", "extra"))
        if i < 600:
            labels.append((i, int(kind != 0), int(kind == 1)))
    docs.append((None, None, None, None, None))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, bad string")
    taught = quality.train(table, spark.createDataFrame(labels + [(1, None, None)], "doc_id long, quality int, toxic int"))
    got = quality.classify(table, taught).collect()
    assert len(got) == len(docs)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id >= 600]
    assert sum(r.keep == (r.doc_id % 6 > 1) for r in held_out) >= 0.97 * len(held_out)


def test_quality_without_labels_keeps_everything(spark):
    table = spark.createDataFrame([(1, "a", "s", "en")], "doc_id long, text string, source string, lang string")
    model = quality.train(table, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert [r.keep for r in quality.classify(table, model).collect()] == [True]
    assert quality.classify(table.limit(0), model).count() == 0


def test_toxic_words_of_a_single_source_are_known(spark):
    rng = random.Random(3)
    words = [f"wo{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    for source in ("forum", None):
        # "zork" is a made-up insult; "plum" is only in copies of one toxic text.
        toxic = [" ".join([*rng.choices(words, k=30), "zork"]) for _ in range(20)] + ["zork plum"] * 10
        good = [" ".join(rng.choices(words, k=30)) for _ in range(200)]
        docs = [(i, text, source) for i, text in enumerate(toxic + good)]
        labels = [(i, 1, int(i < len(toxic))) for i in range(len(docs))]
        taught = quality.train(spark.createDataFrame(docs, f"{DOCS}, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
        assert b"zork" in taught.words and b"plum" not in taught.words
