"""Raw-format readers: files written by the library or by hand read back to the same rows.

Hand-written files here (run-info CSV, sample sheet, BIOM JSON) are made up for the tests.
"""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from amplicore.plans import features, reads
from amplicore.sources import files, lookup, runs


def test_fasta_round_trip(spark, sf_small, scratch):
    cat = features.sequence_catalogue(spark, sf_small)
    path = os.path.join(scratch, "seqs.fasta")
    features.feat.fasta_lines(cat).orderBy("ordinal").select("line").write.text(path)
    back = files.read_fasta(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cat.select("seq_id", "seq").collect()))


def test_fastq_text_round_trip(spark, sf_tiny, scratch):
    from amplicore.session import OUTPUT_DIR_CONF

    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    try:
        reads.write_fastq_files(spark, sf_tiny).collect()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    paths = glob.glob(os.path.join(scratch, "write_fastq_files-*", "fastq", "*.fastp.fastq.gz"))
    back = files.read_fastq_text(spark, paths)
    job = reads.ReadProcessing(spark, sf_tiny)
    want = job.filtered.join(job.reads.select("run_accession", "mate", "record_no", "read_name"),
                             ["run_accession", "mate", "record_no"])
    got = sorted((r["read_name"], r["seq"], r["qual"]) for r in back.collect())
    assert got == sorted((r["read_name"], r["seq"], r["qual"]) for r in want.collect())
    per_file = {r["file_name"]: r["n"] for r in back.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(per_file.values()) == len(got)


def test_runinfo_and_sample_sheet(spark, scratch):
    runinfo = os.path.join(scratch, "runinfo.csv")
    with open(runinfo, "w") as fh:
        fh.write("Run,TaxID,SRAStudy,size_MB,avgLength\nSRR1,9606,SRP1,12,150\n\nSRR2,9606,SRP1,13,151\n")
    df = files.read_runinfo(spark, runinfo)
    assert df.columns == ["run", "tax_id", "sra_study", "mb", "length"]
    assert sorted(r["run"] for r in df.collect()) == ["SRR1", "SRR2"]
    sheet = os.path.join(scratch, "sheet.tsv")
    with open(sheet, "w") as fh:
        fh.write("#SampleID\tDescription\tT1D\n#q2:types\tcategorical\tcategorical\ns1\tfeces\tyes\ns2\t\tNo\n")
    md = files.read_sample_sheet(spark, sheet, "T")
    assert md.columns == ["sample_name", "description", "t1d", "table_id"]
    assert sorted(r["sample_name"] for r in md.collect()) == ["s1", "s2"]


def test_biom_json(spark, scratch):
    path = os.path.join(scratch, "t.biom")
    with open(path, "w") as fh:
        json.dump({"id": "T", "rows": [{"id": "ACGT"}, {"id": "GGCC"}], "columns": [{"id": "s1"}, {"id": "s2"}],
                   "matrix_type": "sparse", "data": [[0, 1, 5.0], [1, 0, 2.0], [1, 1, 0.0]]}, fh)
    got = sorted(map(tuple, files.read_biom_json(spark, path).collect()))
    assert got == [("T", "ACGT", "s2", 5.0), ("T", "GGCC", "s1", 2.0)]


def test_write_table_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", "x\ty", 1), ("b", None, 2)], "k string, v string, n int")
    files.write_table(df, scratch, "t.tsv")
    back = spark.read.csv(os.path.join(scratch, "t.tsv"), sep="\t", header=True, quote='"', escape='"')
    assert sorted((r["k"], r["v"], r["n"]) for r in back.collect()) == [("a", "x\ty", "1"), ("b", None, "2")]


def test_a_large_fastq_file_is_read_in_pieces(spark, scratch):
    # made-up records; some quality lines begin like a name
    want = [(i, f"@read {i}", "ACGT" * (i % 9 + 1), "@III" * (i % 9 + 1)) for i in range(4000)]
    for name, records in [("a.fastq", want), ("b.fastq", want[:3])]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.writelines(f"{name}\n{seq}\n+\n{qual}\n" for _, name, seq, qual in records)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 5
        found = files.read_fastq_text(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(tuple(r)[1:] for r in found if r.file_name == "a.fastq") == want
    assert sorted(tuple(r)[1:] for r in found if r.file_name == "b.fastq") == want[:3]


def test_reports_and_lookup_from_text_files(spark, scratch):
    # made-up reports: columns in another order, a missing one, quoted cells
    with open(os.path.join(scratch, "one.txt"), "w") as fh:
        fh.write('study_accession\trun_accession\tlibrary_name\treport_line\nP1\tR1\t" a ""b""\tc\nd"\t7\nP1\tR2\t\t8\n')
    with open(os.path.join(scratch, "two.txt"), "w") as fh:
        fh.write("report_line\trun_accession\textra\n1\tR3\tx\n")
    found = {r.run_accession: r for r in runs.read_report_files(spark, scratch, ["extra"]).collect()}
    assert found["R1"].library_name == ' a "b"\tc\nd' and found["R1"].report_line == 7 and found["R2"].library_name is None
    assert found["R3"].study_accession is None and found["R3"].extra == "x" and found["R1"].extra is None
    for name, sep in [("lookup.tsv", "\t"), ("lookup.csv", ",")]:
        path = os.path.join(scratch, name)
        with open(path, "w") as fh:
            fh.write("".join(sep.join(line) + "\n" for line in [("sample_type", "empo_1", "simple_sample_type"), ("soil", "Free", "dirt"), ("soil", "Host", "earth")]))
        assert [tuple(r) for r in lookup.load_type_lookup(lookup.read_type_lookup(spark, path)).collect()] == [("soil", "earth", "Host", None, None)]
