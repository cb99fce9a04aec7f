from stintwise.operators.sequence_audits import audit_label_alignment
from tests.made_up import create_df, make_lap


def test_label_alignment_audit_avoids_broadcast_join_on_small_input(spark, capsys):
    rows = [
        make_lap(i, lap_number=i, pit_stop=i % 2, pit_next_lap=1 - i % 2)
        for i in range(1, 7)
    ]
    report = audit_label_alignment(create_df(spark, rows), "pit_next_lap")
    actual = sorted(
        (row.lap_offset, row.n_compared, row.agreement) for row in report.collect()
    )
    assert actual == [(0, 6, 0), (1, 5, 1), (2, 4, 0)]
    report.explain()
    assert "Broadcast" not in capsys.readouterr().out
