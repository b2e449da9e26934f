FROM ${run_errors}
