"""A source may be one file or a folder of part files; streams read both alike."""

import pytest

from starforge.streaming import activity, answers


@pytest.mark.parametrize("source", ["web_session", "nps_response"])
def test_part_files_give_the_same_rows_as_one_file(spark, sf0001, tmp_path, source):
    spark.read.parquet(f"{sf0001}/{source}.parquet").repartition(3).write.parquet(f"{tmp_path}/in/{source}.parquet")
    found = []
    for name, folder in (("file", sf0001), ("parts", f"{tmp_path}/in")):
        root = f"{tmp_path}/{name}"
        run, read = {
            "web_session": (activity.run_online_activity, activity.read_online_activity),
            "nps_response": (answers.run_answer_stream, answers.current_answers),
        }[source]
        run(spark, folder, root).awaitTermination()
        found.append(sorted(map(str, read(spark, root).collect())))
    assert found[0] == found[1] and len(found[0]) > 50
