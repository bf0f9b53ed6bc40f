"""Rewrites equal their literal definitions on random small tables with nulls and repeats."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockwave import schemas
from stockwave.operators import cascades, inventory, quality

small_id = st.one_of(st.none(), st.integers(1, 5))
edge = st.tuples(small_id, small_id, st.one_of(st.none(), st.integers(1, 3)))
reading = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.sampled_from(["0.00", "1.00", "1.01", "-1.005", "7.50"])),
    st.one_of(st.none(), st.integers(1, 4)),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _readings(spark, rows):
    typed = [(p, None if a is None else Decimal(a).quantize(Decimal("0.01")), t) for p, a, t in rows]
    return spark.createDataFrame(typed, schemas.AMOUNTS)


@SETTINGS
@given(rows=st.lists(edge, max_size=25))
def test_second_wave_counts_equal_counted_chains(spark, rows):
    retweets = spark.createDataFrame(rows, schemas.RETWEETS)
    chains = Counter()
    for a in rows:
        for b in rows:
            if a[1] is not None and a[2] is not None and a[1] == b[0] and a[2] == b[2]:
                chains[a[1]] += 1
    got = {r.SUBSCRIBER_ID: r.NUMBER_RETWEETS for r in cascades.second_wave_counts(retweets).collect()}
    assert got == dict(chains)
    paths = Counter(tuple(r) for r in cascades.second_wave_paths(retweets).collect())
    assert sum(paths.values()) == sum(chains.values())


@SETTINGS
@given(rows=st.lists(edge, max_size=25), k=st.integers(2, 4))
def test_k_wave_counts_equal_enumerated_walks(spark, rows, k):
    retweets = spark.createDataFrame(rows, schemas.RETWEETS)

    def walks(start, message, hops):
        if hops == 0:
            return 1
        return sum(walks(e[1], message, hops - 1) for e in rows if e[0] == start and e[2] == message and start is not None)

    want = Counter()
    for e in rows:
        if e[1] is not None and e[2] is not None:
            n = walks(e[1], e[2], k - 1)
            if n:
                want[e[1]] += n
    got = {r.USER_ID: r.NUMBER_RETWEETS for r in cascades.nth_wave_counts(retweets, k).collect()}
    assert got == dict(want)


@SETTINGS
@given(rows=st.lists(reading, max_size=30))
def test_latest_readings_equal_aggregate_then_join(spark, rows):
    amounts = _readings(spark, rows)
    known = [(p, a, t) for p, a, t in _readings(spark, rows).collect() if p is not None and t is not None]
    latest = {}
    for p, _, t in known:
        latest[p] = max(latest.get(p, t), t)
    want = Counter((p, t, a) for p, a, t in known if latest[p] == t)
    assert Counter(tuple(r) for r in inventory.latest_readings(amounts).collect()) == want


@SETTINGS
@given(rows=st.lists(reading, max_size=30))
def test_current_reading_is_latest_then_largest(spark, rows):
    amounts = _readings(spark, rows)
    best = {}
    for p, a, t in amounts.collect():
        if p is None or t is None:
            continue
        key = (t, a is not None, a if a is not None else 0)
        if p not in best or key > best[p][0]:
            best[p] = (key, (p, t, a))
    got = {tuple(r) for r in inventory.current_reading(amounts).collect()}
    assert got == {v for _, v in best.values()}


@SETTINGS
@given(rows=st.lists(reading, max_size=30))
def test_validation_passes_one_copy_of_each_clean_reading(spark, rows):
    amounts = _readings(spark, rows)
    positions = spark.createDataFrame([(1, "W", "P", 0), (2, "W", "P", 0), (2, "X", "P", 0)], schemas.POSITIONS)
    got = quality.validate_readings(amounts, positions).collect()
    assert len(got) == len(rows)
    clean = [tuple(r)[:3] for r in got if r.problem is None]
    assert len(clean) == len(set(clean))
    assert set(clean) == {
        (p, a, t) for p, a, t in amounts.collect() if p in (1, 2) and a is not None and t is not None
    }
