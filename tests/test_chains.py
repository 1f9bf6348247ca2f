"""Chains of steps against a walk through the events in order, on small made-up events."""

import random

import pytest
from pyspark.sql import functions as F
from watchtower.operators.chains import MANY, ONE, OPTIONAL, Step, chain_matches


def step(name, kind, times=ONE, same=None, within_s=None):
    return Step(name, f"kind = '{kind}'", same or {}, times, within_s)


CHAINS = {
    "one, many, optional": [step("a", "A"), step("b", "B", ONE, {"src": "a.dst"}), step("c", "C", MANY, {"dst": "a.dst"}, 40), step("d", "D", OPTIONAL, {"dst": "a.dst"}, 40)],
    "many between singles": [step("a", "A"), step("b", "A", MANY, {"dst": "a.dst"}), step("c", "C", ONE, {"dst": "a.dst", "src": "a.src"})],
    "optional in the middle": [step("a", "A"), step("b", "B", MANY, {"dst": "a.dst"}), step("c", "C", OPTIONAL, {"dst": "a.dst"}, 10), step("d", "D", ONE, {"src": "a.dst"}), step("e", "A", MANY)],
    "no condition on others": [step("a", "A"), step("b", "A"), step("c", "B", OPTIONAL)],
}


def walk(events, steps):
    """Each attempt by looking at all later events."""
    out = {}
    for start in (e for e in events if steps[0].where == f"kind = '{e['kind']}'"):
        found, at, waiting = {steps[0].name: start}, start, []

        def fits(e, s):
            value = lambda path: found[path.split(".")[0]][path.split(".")[1]]
            return (s.where == f"kind = '{e['kind']}'" and all(e[c] is not None and e[c] == value(p) for c, p in s.same.items())
                    and (s.within_s is None or e["ts"] - start["ts"] <= s.within_s))

        place = lambda e: (e["ts"], e["ingest_offset"])
        for s in steps[1:]:
            if s.times == MANY:
                waiting.append([s, at, None])
                continue
            later = next((e for e in events if place(e) > place(at) and fits(e, s)), None)
            found[s.name] = later
            if later is None and s.times == ONE:
                break
            if later:
                at = later
                waiting = [[w, a, b or later] for w, a, b in waiting]
        else:
            for s, after, before in waiting:
                inside = [e for e in events if place(after) < place(e) and (before is None or place(e) < place(before)) and fits(e, s)]
                found[s.name] = (len(inside), inside[0]["ingest_offset"], inside[-1]["ingest_offset"]) if inside else None
                if not inside:
                    break
            else:
                out[start["ingest_offset"]] = {k: v["ingest_offset"] if isinstance(v, dict) else v for k, v in found.items()}
    return out


@pytest.mark.parametrize("name", CHAINS)
def test_chains_equal_a_walk(spark, name):
    rng = random.Random(name)
    events = [{"ts": rng.randrange(200), "ingest_offset": i, "kind": rng.choice("ABCD"), "src": rng.choice(["x", "y", None]), "dst": rng.choice(["x", "y", None])} for i in range(250)]
    events.sort(key=lambda e: (e["ts"], e["ingest_offset"]))
    table = spark.createDataFrame([tuple(e.values()) for e in events], "ts long, ingest_offset long, kind string, src string, dst string")
    steps = CHAINS[name]
    got = {}
    for r in chain_matches(table.withColumn("ts", F.timestamp_seconds("ts")), steps).collect():
        row = {s.name: r[s.name] for s in steps}
        got[row[steps[0].name].ingest_offset] = {
            k: None if v is None else (v.n, v["first"].ingest_offset, v["last"].ingest_offset) if "n" in v else v.ingest_offset for k, v in row.items()}
    want = walk(events, steps)
    assert got == want and want
