"""Job input paths within a directory of raw tables."""


def get_benchmark_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of the two benchmark inputs."""
    return {
        name: f"{data_dir}/{name}.parquet"
        for name in ("fee_schedule", "provider_services")
    }


def claim_locations(data_dir: str) -> dict[str, str]:
    """Return the paths of the claim feed and its two benchmark inputs."""
    return {
        "claims": f"{data_dir}/claim_extract.parquet",
        **get_benchmark_paths(data_dir),
    }


def decisions_location(data_dir: str) -> str:
    """Return the path of the payer decisions table for FHIR claims."""
    return f"{data_dir}/eob_decisions.parquet"


def fhir_locations(data_dir: str) -> dict[str, str]:
    """Return the paths of the landed FHIR files and the adjudication code lookup table."""
    return {
        "files": f"{data_dir}/fhir_files.parquet",
        "dictionary": f"{data_dir}/adjudication_codes.parquet",
    }
