import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 12)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf):
    """Rows of a pandas frame as a sorted list of normalised tuples."""
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=repr)


def spark_rows(df):
    return rows_of(df.toPandas())


def assert_same_rows(spark_df, expected_pdf):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns)
    assert rows_of(got) == rows_of(expected_pdf)
