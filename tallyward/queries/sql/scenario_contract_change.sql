SELECT * FROM simulated_services WHERE scenario_type = 'provider_contract_change'
