from acadstar.plans.warehouse import Warehouse
from acadstar.streaming.conduct_stream import LATEST, REJECTS, run_conduct_stream
from tests.helpers import bundle, frame


def test_a_batch_is_merged_without_writing_the_earlier_ones_again(spark, tmp_path):
    wh, landing = Warehouse(spark, f"{tmp_path}/warehouse"), f"{tmp_path}/landing"
    keys = bundle(spark, student=[{"student_id": "S1"}, {"student_id": "S2"}], term=[{"term_id": "T"}])

    def land(file_name, *rows):
        frame(spark, "conduct", [{"file_name": file_name, "line_no": i, "student_id": s, "term_id": "T", "conduct_score": score}
                                 for i, (s, score) in enumerate(rows)]).coalesce(1).write.parquet(f"{landing}/{file_name}")

    def run():
        fact = run_conduct_stream(spark, landing, wh, f"{tmp_path}/checkpoint", keys, files_per_trigger=1)
        return {r.student_id: r.conduct_score for r in fact.collect()}

    land("f2", ("S1", "70"), ("S9", "50"))
    assert run() == {"S1": 70}
    land("f1", ("S1", "60"), ("S2", "80"))
    land("f3", ("s2 ", "90"))
    assert run() == {"S1": 70, "S2": 90}
    assert [r.student_id for r in wh.read(REJECTS).collect()] == ["S9"]
    assert spark.read.option("recursiveFileLookup", "true").parquet(wh.path(LATEST)).count() == 5
