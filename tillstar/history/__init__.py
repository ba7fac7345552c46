"""History across exports: change tracking, record versions, late-arriving rows and incremental aggregates."""
