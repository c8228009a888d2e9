"""End-to-end CLI tests using text files. All messages and malformed lines are synthetic."""

import json
import os
import re
import time
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from tests.captures import to_arrow_table, make_tick
from tickloom.cli import main
from tickloom.jobs.series import run_series
from tickloom.streaming import aggregates, series
from tickloom.streaming.ingest import read_dump, start_ingest
from tickloom.streaming.job import StreamJob

TIME = "2022-12-29 10:00:00.123456"


def update(*prices, product="ETH-USD") -> str:
    changes = [["buy", str(price), "0.5"] for price in prices]
    event_time = f"{TIME.replace(' ', 'T')}Z"
    return json.dumps(
        {
            "type": "l2update",
            "product_id": product,
            "changes": changes,
            "time": event_time,
        }
    )


def tick_line(price) -> str:
    return f"l2update,ETH-USD,buy,{price},0.5,{TIME}"


def write(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def read_output_lines(output_dir: Path) -> list[str]:
    files = sorted(output_dir.rglob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def strip_clock_field(lines: list[str]) -> list[str]:
    return sorted(line.rpartition(",")[0] for line in lines)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces ``~`` with ``tmp_path`` and returns captured stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_ingest_appends_subscribed_changes_in_order_across_runs(spark, run, tmp_path):
    command = (
        "ingest --target file --input ~/feed --output ~/ticks --work ~/work --once"
    )
    command += " --products ETH-USD"
    write(
        tmp_path / "feed/1",
        update(1, 2),
        "{torn",
        update(9, product="X"),
        '{"x":1}',
        update(),
    )
    run(command)
    write(tmp_path / "feed/2", *(update(price) for price in range(3, 200)))
    run(command)
    assert read_output_lines(tmp_path / "ticks") == [
        tick_line(price) for price in range(1, 200)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "work/quarantine")).drop("batch")
    assert quarantine_df.collect() == [(2, "{torn", "not_object")]
    assert len(list(tmp_path.glob("work/quarantine/batch=*"))) == 1
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_ingest_cap_does_not_truncate_last_message_and_persists_across_runs(
    run, tmp_path, folder
):
    for file_index, messages in enumerate(
        [[update(1, 2)], [update(3, 4), update(5)], [update(6)]]
    ):
        write(tmp_path / f"feed/{file_index}", *messages)
        run(
            "ingest --input ~/feed --topic-folder ~/topic --work ~/ingest --once --cap 3"
        )
    run(
        "dump --topic-folder ~/topic --output ~/dump --work ~/tail --once --start earliest"
    )
    values = [row.value_text for row in read_dump(folder / "dump").collect()]
    assert sorted(values) == [tick_line(price) for price in (1, 2, 3, 4)]


@pytest.mark.parametrize(
    "command, pattern",
    [
        ("word-count --input ~/ticks", r"buy,(\d+),"),
        ("ingest --target print --input ~/feed", r'"buy", "(\d+)"'),
        ("dump --topic-folder ~/topic --start earliest", r"buy,(\d+),"),
        ("bar-mean --input ~/bars", r"\(\d+,(\d+),"),
        (
            "live --input ~/feed --topic-folder ~/own --results ~/results --poll 0.1",
            r"\(P(\d+)-",
        ),
        (
            "series --kind kafka --topic-folder ~/topic --results ~/results",
            r"\(P(\d+)-",
        ),
        ("series --kind file --input ~/ticks --results ~/results", r"\(P(\d+)-"),
        ("series --kind batch --input ~/ticks --results ~/results", r"\(P(\d+)-"),
    ],
)
def test_every_row_is_printed_once_by_default(run, tmp_path, command, pattern):
    numbers = list(range(1, 151))
    write(tmp_path / "feed", *(update(n, product=f"P{n}") for n in numbers))
    write(
        tmp_path / "ticks", *(tick_line(n).replace("ETH-USD", f"P{n}") for n in numbers)
    )
    write(tmp_path / "bars", *(f"d,{n}" for n in numbers))
    if "~/topic" in command:
        run("ingest --input ~/feed --topic-folder ~/topic --work ~/ingest --once")
    stdout = run(f"{command} --work ~/work --once")
    assert sorted(map(int, re.findall(pattern, stdout))) == numbers


def test_no_echo_writes_rows_without_printing_and_old_files_are_still_read(
    run, tmp_path
):
    command = "series --kind file --input ~/ticks --results ~/results --work ~/job --once --no-echo"
    for price, age_days in ((1, 0), (2, 400)):
        write(tmp_path / f"ticks/{price}", tick_line(price))
        os.utime(tmp_path / f"ticks/{price}", 2 * (time.time() - age_days * 86_400,))
        assert "ETH-USD" not in run(command)
    assert len(read_output_lines(tmp_path / "results")) == 2


def test_files_per_batch_limit_does_not_change_series(run, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)
    write(tmp_path / "feed", *map(update, range(60)))
    run("ingest --target file --input ~/feed --output ~/ticks --work ~/ingest --once")
    part_files = sorted(tmp_path.glob("ticks/*/part-*"))
    for age_minutes, part_file in enumerate(part_files):
        os.utime(part_file, 2 * (time.time() - 60 * age_minutes,))
    for name, flag in (("whole", ""), ("limited", "--files-per-batch 1")):
        run(
            f"series --kind file --input ~/ticks --results ~/{name} --work ~/_{name} --once {flag}"
        )
    assert len(list(tmp_path.glob("limited/file/*"))) == len(part_files) == 3
    unlimited_lines, limited_lines = (
        strip_clock_field(read_output_lines(tmp_path / name))
        for name in ("whole", "limited")
    )
    assert unlimited_lines == limited_lines


def test_dump_starts_at_latest_offset_and_resumes_from_checkpoint(run, tmp_path):
    outputs = []
    for price in (1, 2, 3):
        write(tmp_path / f"feed{price}", update(price))
        run(
            f"ingest --input ~/feed{price} --topic-folder ~/topic --work ~/ingest{price} --once"
        )
        if price != 2:
            outputs.append(run("dump --topic-folder ~/topic --work ~/tail --once"))
    assert [sorted(re.findall(r"buy,(\d)", stdout)) for stdout in outputs] == [
        [],
        ["2", "3"],
    ]


def test_ingest_can_print_the_raw_feed(run, tmp_path):
    write(tmp_path / "feed.txt", "{torn")
    assert "{torn\n" in run(
        "ingest --target print --input ~/feed.txt --work ~/work --once"
    )


def test_all_run_modes_log_same_series_and_report_reads_logs(run, tmp_path):
    expected = [
        f"(ETH-USD-buy,10.0,{TIME},1,(-1.0,-1.0),-1.0",
        f"(ETH-USD-buy,15.0,{TIME},2,(-1.0,20.0),-1.0",
        f"(ETH-USD-buy,20.0,{TIME},3,(20.0,30.0),25.0",
    ]
    common_flags = "--results ~/results --width 2 --once"
    for file_index, prices in enumerate([(10, "n/a", 20), (30,)]):
        write(tmp_path / f"ticks/{file_index}", *map(tick_line, prices))
        write(tmp_path / f"feed/{file_index}", update(*prices))
        stdout = run(f"series --kind file --input ~/ticks --work ~/file {common_flags}")
        run(
            f"live --input ~/feed --topic-folder ~/topic --work ~/live --poll 0.1 {common_flags}"
        )
    assert expected[2] in stdout and expected[1] not in stdout
    assert strip_clock_field(read_output_lines(tmp_path / "results/file")) == expected
    assert strip_clock_field(read_output_lines(tmp_path / "results/kafka")) == expected

    run(f"series --topic-folder ~/topic --work ~/second-run {common_flags}")
    assert strip_clock_field(read_output_lines(tmp_path / "results/kafka")) == sorted(
        2 * expected
    )
    assert "(ETH-USD-buy,3,20.0,[20.0, 30.0])" in run("show series --work ~/second-run")

    stdout = run(f"series --kind batch --input ~/ticks --work ~/batch {common_flags}")
    assert expected[2] in stdout and re.search(r"elapsed: [\d.]+ s", stdout)
    assert (
        strip_clock_field(read_output_lines(tmp_path / "results/batch")) == expected[2:]
    )

    for _ in range(2):
        stdout = run("report --results ~/results --output ~/report")
    assert re.findall(r"(\w+: \d+) records in 1 categories", stdout) == [
        "file: 3",
        "kafka: 6",
    ]
    chart_paths = sorted((tmp_path / "report/charts").rglob("*.svg"))
    titles = [
        ElementTree.parse(chart_path).getroot()[0].text for chart_path in chart_paths
    ]
    assert titles == ["ETH-USD-buy, file", "ETH-USD-buy, kafka"]


def test_backfill_is_not_repeated_on_restart(run, tmp_path, folder):
    write(tmp_path / "ticks.txt", tick_line(10), tick_line(20))
    for file_index, price in enumerate((30, 40)):
        write(tmp_path / f"feed/{file_index}", update(price))
        run("ingest --input ~/feed --topic-folder ~/topic --work ~/ingest --once")
        run("backfill --input ~/ticks.txt --topic-folder ~/topic --work ~/state --once")
        write(tmp_path / "ticks.txt", tick_line(999))
    state_df = series.get_state_table(StreamJob(folder / "state")).read()
    assert state_df.select("n_backfilled", "idx", "mean_price").collect() == [
        (2, 4, 25)
    ]


def test_invalid_options_and_missing_sources_are_rejected(spark, run, folder):
    job = StreamJob(folder)
    with pytest.raises(ValueError, match="kind must be"):
        run_series("stream", "ticks.txt", job, folder)
    with pytest.raises(ValueError, match="target must be"):
        start_ingest(spark.range(1), job, "socket")
    for kind, error_pattern in [
        ("file", "file name"),
        ("batch", "file name"),
        ("kafka", "the topic"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            run(f"series --kind {kind} --results ~/results --work ~/work")
    for flags in (
        "--kafka a.invalid --batches-per-read 1",
        "--kind batch --files-per-batch 1",
    ):
        with pytest.raises(ValueError, match="batch"):
            run(f"series {flags} --results ~/results --work ~/work")
    with pytest.raises(SystemExit):
        run("series --results ~/results --work ~/work --widht 5")


def test_reloading_does_not_duplicate_rows(spark, run, tmp_path):
    command = "load --input ~/ticks --output ~/table --quarantine ~/rejected"
    write(tmp_path / "ticks/b", tick_line(1), tick_line(1), "torn,line")
    with pytest.raises(ValueError, match="line 3: too_few_fields"):
        run(f"{command} --strict")
    assert not (tmp_path / "table").exists()

    run(command)
    write(tmp_path / "ticks/a", tick_line(2))
    run(command)
    partition_df = spark.read.parquet(str(tmp_path / "table/tick_date=2022-12-29"))
    assert sorted(row.price for row in partition_df.collect()) == [1, 1, 2]
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == 1


def test_bar_mean_skips_headers_and_resumes_after_restart(run, tmp_path):
    command = "bar-mean --input ~/bars --work ~/work --once"
    write(tmp_path / "bars/a.csv", "date,close", "d,10", "d,20,ignored")
    assert "(2,1,10.0)\n(3,2,15.0)\n" in run(command)
    write(tmp_path / "bars/b.csv", "date,close", "d,60")
    assert "(5,3,30.0)\n" in run(command)


def test_word_count_writes_or_prints_and_ignores_unknown_flags(run, tmp_path):
    assert "(the,7)" in run("word-count --launcher-flag 1").splitlines()
    write(tmp_path / "text.txt", "be,--that To\xa0to", "", "  to\x1cbe,--that")
    assert run("word-count --input ~/text.txt --output ~/counts") == ""
    assert sorted(read_output_lines(tmp_path / "counts")) == [
        "(To,1)",
        "(be,--that,2)",
        "(to,2)",
    ]


def test_word_totals_accumulate_as_files_arrive(run, tmp_path, folder):
    for file_index, text in enumerate(["bid ask bid", "bid"]):
        write(tmp_path / f"text/{file_index}", text)
        run("word-totals --input ~/text --work ~/work --once")
    stdout = run("word-totals --input ~/text --work ~/other --once --files-per-batch 1")
    assert re.findall(r"batch (\d): 1 rows read", stdout) == ["0", "1"]
    totals_df = aggregates.get_word_table(StreamJob(folder / "work")).read()
    assert dict(totals_df.collect()) == {"bid": 3, "ask": 1}


@pytest.mark.parametrize(
    "job, n_rows",
    [
        ("latest", 1),
        ("sliding-means", 10),
        ("closed-minutes", 1),
        ("first-arrivals", 2),
        ("spikes", 1),
        ("expiring-means", 11),
        ("book", 2),
        ("sessions", 2),
    ],
)
def test_show_exports_table_written_by_watch(run, tmp_path, job, n_rows):
    ticks = [*(make_tick(seq, 4) for seq in range(10)), make_tick(10, 6, second=3600)]
    pq.write_table(to_arrow_table("ticks", ticks), tmp_path / "ticks")
    assert "batch 0: " in run(f"watch {job} --input ~/ticks --work ~/work --once")
    run(f"show {job} --work ~/work --output ~/exported")
    assert pq.read_table(tmp_path / "exported").num_rows == n_rows


def test_show_raises_for_missing_table(run):
    with pytest.raises(FileNotFoundError, match="no book job"):
        run("show book --work ~/work")


def test_named_queries_are_listed_printed_and_stored(spark, run, tmp_path, odd_capture):
    assert re.search(r"^top_of_book +Find ", run("queries"), re.MULTILINE)
    command = f"query subscription_coverage --data {odd_capture}"
    assert "(OLD-USD,silent,0,null)" in run(command)
    run(f"{command} --output ~/coverage")
    assert (
        spark.read.parquet(str(tmp_path / "coverage")).filter("status = 'ok'").count()
        == 1
    )


def test_recorded_text_files_can_be_queried_with_parameters(run, tmp_path):
    write(tmp_path / "ticks.txt", tick_line(10), "", tick_line(20), tick_line(60))
    for table in ("ticks", "tick_lines"):
        run(f"record {table} --input ~/ticks.txt --data ~/capture")
    stdout = run('query category_series --data ~/capture --params {"width":2}')
    assert f"(4,ETH-USD-buy,{TIME},3,30.0,[20.0, 60.0],40.0)" in stdout
    assert "ticks.txt,blank,1)" in run("query tick_file_line_counts --data ~/capture")


def test_merge_into_saved_state_is_idempotent_per_load(run, tmp_path):
    saved_state = [("AAA-USD-buy", None, 3, 10.0, [10.0, 10.0])]
    pq.write_table(to_arrow_table("saved_state", saved_state), tmp_path / "saved")
    pq.write_table(to_arrow_table("ticks", [make_tick(1, 30)]), tmp_path / "ticks")
    for _ in range(2):
        stdout = run(
            "merge --input ~/ticks --load 0 --state ~/state --saved ~/saved --width 2"
        )
        assert "(AAA-USD-buy,2024-03-09 12:00:00,4,15.0,[10.0, 30.0],20.0)" in stdout
