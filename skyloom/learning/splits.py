"""Deterministic train/test split shared by all models."""

TEST_SPLIT_MODULUS = 5


def assign_split(label: str, key: str) -> str:
    """Return SQL yielding `unlabelled` for null labels, `test` for every fifth key, else `train`."""
    return f"""case when {label} is null then 'unlabelled'
        when {key} % {TEST_SPLIT_MODULUS} = 0 then 'test' else 'train' end"""
