SELECT * EXCLUDE (affected_provider_flag) FROM simulated_services WHERE scenario_type = 'benchmark_alignment'
