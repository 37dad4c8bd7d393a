"""Prefix trie, conversation repair and web archives against brute force and round trips.

All conversations and pages here are made up for the tests, some of them damaged on purpose.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import struct
from collections import defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from sluice.llm import prefix_trie, queries, warc
from sluice.llm.conversations import gather_turns
from sluice.llm.repair import cheapest_repair, repair_conversations

ROWS = "conv_id long, turn int, role string, text string, depth string"


def _conversations(spark, seed=1):
    """Conversations with shared beginnings, one of 60 turns, odd values and a column with a common name."""
    draw = random.Random(seed)
    rows = []
    for conv_id in [*range(-3, 40), 9000, None]:
        for turn in range(60 if conv_id == 7 else draw.randrange(1, 7)):
            rows.append((conv_id, turn, "ua"[turn % 2], draw.choice(["Hi there.", "no", "Hi there."]), "x"))
    rows += [(50, None, None, None, "x"), (50, 1, "u", "", "x"), (50, 1, "u", "", "x"), (51, 0, "u", "Hi there.", None)]
    return spark.createDataFrame(rows, ROWS)


def _turns(conversations):
    turns = defaultdict(list)
    for row in conversations.collect():
        turns[row.conv_id].append((row.turn is not None, row.turn or 0, row.role or "", row.text or ""))
    return {conv_id: [turn[2:] for turn in sorted(of)] for conv_id, of in turns.items()}


def _trie_by_hand(turns):
    members = defaultdict(list)
    for conv_id, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv_id)
    smallest = {node: min((i for i in ids if i is not None), default=None) for node, ids in members.items()}
    result = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = sorted(i for i in ids if i is not None and len(turns[i]) == len(node))
        result.append((
            smallest[node], len(node), smallest[node[:-1]] if node else None, len(ids),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(result, key=repr)


@pytest.mark.parametrize("band", [2, 3, 16])
def test_prefix_trie_equals_brute_force(spark, monkeypatch, band):
    conversations = _conversations(spark)
    turnless = spark.createDataFrame([(60,), (61,), (5,)], "conv_id long")
    want = _trie_by_hand(_turns(conversations) | {60: [], 61: []})
    whole = prefix_trie.prefix_trie
    monkeypatch.setattr(prefix_trie, "prefix_trie", lambda c: whole(c, band))
    got = queries.shared_beginnings(gather_turns(conversations, turnless))
    assert sorted(map(tuple, got.collect()), key=repr) == want


def test_prefix_trie_of_nothing(spark):
    assert queries.shared_beginnings(gather_turns(_conversations(spark).limit(0))).count() == 0


def test_many_ends_at_one_node_keep_their_order(spark):
    ends = spark.range(0, 30_000, 3).select(F.lit(b"n").alias("node"), (F.col("id") - 9000).alias("conv_id"))
    ids = ",".join(str(i - 9000) for i in range(0, 30_000, 3))
    assert [tuple(row) for row in prefix_trie.end_digests(ends).collect()] == [
        (bytearray(b"n"), hashlib.sha256(ids.encode()).hexdigest())]


def _cheapest_by_search(initials, faults):
    """Least cost and letters by trying all edits in order of cost and letters."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, letters, row, roles = heapq.heappop(waiting)
        # What came before the last role matters only as far as a system turn must stand first.
        if (row, roles[-1:]) in done:
            continue
        done.add((row, roles[-1:]))
        if row == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        steps = [("I", 3, row, role) for role in "ua"]
        if row < len(initials):
            steps.append(("D", 4, row + 1, ""))
            if faults[row] not in "bd":
                extra = 3 * (faults[row] == "t")
                steps += [("K", extra, row + 1, initials[row])] + [("R", 3 + extra, row + 1, role) for role in "ua"]
        for letter, more, following, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, letters + letter, following, roles + role))


def test_repairs_are_cheapest_and_first_in_order():
    draw = random.Random(5)
    for _ in range(1500):
        n = draw.randrange(9)
        initials = "".join(draw.choice("suauau x") for _ in range(n))
        faults = "".join(draw.choice("....tbd") for _ in range(n))
        assert cheapest_repair(initials, faults)[:2] == _cheapest_by_search(initials, faults), (initials, faults)


def test_long_conversations_are_repaired_in_linear_time():
    cost, letters, rows, _ = cheapest_repair("u" * 100_000, "." * 100_000)
    assert cost == 150_000 and len(letters) >= 100_000 and len(rows) % 2 == 0


def test_faults_and_repaired_turns(spark):
    rows = spark.createDataFrame([
        (1, 3, "assistant", "Fine. ", 0), (1, 0, "user", "How are you?", 0), (1, 0, "user", "How are you?", 0),
        (2, None, "assistant", " \t", 0), (2, 5, "robot", "No end", 0), (2, 7, "assistant", "End.", 0),
        (None, 1, None, None, 0)], "conv_id long, turn int, role string, text string, cost int")
    found = {row.conv_id: row for row in repair_conversations(rows, spark.range(4).toDF("conv_id")).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 0, 1, 4, "KDK")
    assert [tuple(turn) for turn in found[1].repaired] == [("user", "How are you?"), ("assistant", "Fine. ")]
    assert tuple(found[2])[1:8] == (1, 1, 0, 1, 2, 10, "DRK")
    assert [turn.role for turn in found[2].repaired] == ["user", "assistant"]
    assert tuple(found[3])[1:] == tuple(found[0])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert found[None].audit == "D" and len(found) == 5
    assert repair_conversations(rows.limit(0)).count() == 0


def _pages(spark):
    same, body = "<p>same</p>" * 200, "<p>é 漢字 🙂</p>"
    rows = [(i, f"http://a.example/{i}", body * (i % 90) + str(i), "x") for i in range(400)]
    rows += [(i, "http://b.example/", same, "x") for i in (900, 905, 903, 905)]
    rows += [(None, None, same, "x"), (None, None, same + "!", "x"), (None, "u", same + "!", "x")]
    rows += [(910, None, None, "x"), (911, "http://a b.example/\r\nWARC-Type: x", "", None), (912, "", "short", "x"),
             (913, "v", "short", "x"), (914, "w", body * 100_000, "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string")


@pytest.mark.parametrize("archive_bytes", [warc.ARCHIVE_BYTES, 100_000])
def test_archives_round_trip(spark, tmp_path, archive_bytes):
    pages = _pages(spark)
    warc.write_archives(pages, f"{tmp_path}/archives", archive_bytes=archive_bytes)
    read = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    html = defaultdict(list)
    for row in pages.collect():
        html[row.page_id].append((row.html or "").encode())
    assert len(read) == pages.count()
    for row in read:
        content = bytes(row.payload) if row.payload is not None else html[row.refers_to][0]
        assert content in html[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
    revisits = sorted((str(row.page_id), row.refers_to) for row in read if row.record_type == "revisit")
    assert revisits == [("900", 905), ("903", 905)]
    urls = {row.page_id: row.url for row in read}
    assert urls[910] is None and urls[911] == "http://a%20b.example/%0D%0AWARC-Type:%20x" and urls[912] == ""


def test_records_can_be_read_alone_with_the_leading_dictionary(spark, tmp_path):
    warc.write_archives(_pages(spark).where("page_id < 400").coalesce(1), f"{tmp_path}/archives")
    archive = next((tmp_path / "archives").glob("part-*")).read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    frames = archive[8 + size:].split(b"P*M\x18\0\0\0\0")
    records = [reader.decompress(frame) for frame in frames if frame]
    assert all(record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n") for record in records)


def test_no_pages_give_no_archives(spark, tmp_path):
    warc.write_archives(_pages(spark).limit(0), f"{tmp_path}/archives")
    assert warc.read_archives(spark, f"{tmp_path}/archives").count() == 0
