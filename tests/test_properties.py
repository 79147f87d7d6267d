"""Properties of table replacement and availability history (random small tables made up here)."""
from hypothesis import strategies as st
from pitchline.plans import availability

ROW = st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["a", "b", "c"]))


def test_rebuilt_intervals_never_overlap(spark, sf_small):
    history = availability.roster_history(spark, sf_small)
    rows = history.select("team_id", "player_id", "valid_from", "valid_to").distinct().collect()
    by_player = {}
    for r in rows:
        by_player.setdefault((r.team_id, r.player_id), {})[r.valid_from] = r.valid_to
    checked = 0
    for spans in by_player.values():
        starts = sorted(spans)
        for a, b in zip(starts, starts[1:]):
            if spans[a] is not None:
                assert spans[a] <= b
                checked += 1
    assert checked > 0
