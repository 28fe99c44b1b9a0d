"""The profile of raw CSV folders, read back file by file."""

import csv
import glob
import os

from fleetlens.plans.profile_job import profile_files


def test_every_result_of_a_small_tree(spark, scratch):
    # Made-up daily files: one empty, one hidden, a quoted failure flag and a comma in a model.
    files = {
        "q3_2025/data/2025-07-01.csv": "date,serial_number,model,capacity_bytes,failure,x\r\n"
                                       "2025-07-01,S2,\"W,X\",2000000000000,1,\r\n2025-07-01,S1,ST,4000000000000,1,\r\n\r\n",
        "q3_2025/data/2025-07-02.csv": "date,serial_number,model,capacity_bytes,failure,x\n2025-07-02,S1,ST,,\"1\",\n2025-07-02,S3,,-5,0,2025-07-01\n",
        "q3_2025/data/empty.csv": "", "q3_2025/.hidden": "12345",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", newline="") as file:
            file.write(text)
    size = sum(len(text) for text in files.values())
    row = profile_files(spark, f"{scratch}/in", f"{scratch}/out", min_drive_days=2).first()
    assert tuple(row) == (3, size - 5, 4, 3, 3, 1, (6e12 - 5) / 4 / 1e12)

    def result(name):
        (path,) = glob.glob(f"{scratch}/out/{name}/*.csv")
        with open(path, newline="") as file:
            return list(csv.reader(file))[1:]

    assert result("row_count") == [["4"]] and result("file_count") == [["3"]] and result("unique_models") == [["3"]]
    assert result("failure_count") == [["3"]] and result("failure_count_regex") == [["1"]]
    assert result("dataset_sizes") == [["4", str(size)]]
    assert [(path.split("/in/")[1], total) for path, total in result("directory_sizes")] == [("q3_2025/data", str(size - 5)), ("q3_2025", str(size))]
    assert result("header") == [["date,serial_number,model,capacity_bytes,failure,x"]]
    assert result("schema_columns")[5] == ["6", "x"]
    assert result("top_models") == [["2", "ST"], ["1", "W,X"], ["1", ""]]
    assert [r[0] for r in result("top_capacities")] == ["1"] * 4
    assert result("failure_rate_by_model") == [["ST", "2", "2", "36500.0"]]
    assert result("failure_rate_by_quarter") == [["2025_Q3", "4", "3", "27375.0"]]
    assert [r[1] for r in result("head_sample")] == ["S1", "S2"] and [r[1] for r in result("tail_sample")] == ["S1", "S3"]
    assert float(result("average_capacity")[0][1]) == row.average_capacity_tb


def test_an_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    row = profile_files(spark, f"{scratch}/in", f"{scratch}/out").first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, None)
