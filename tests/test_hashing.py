def test_staged_merchant_keys_ignore_case_and_outer_spaces(spark, sf001):
    from sparkvault.jobs.checks import merchant_hash_key

    df = spark.createDataFrame([("MX01",), ("  mx01 ",), ("Mx01",)], "merchant_code string")
    keys = {r.k for r in df.select(merchant_hash_key().alias("k")).collect()}
    assert len(keys) == 1
