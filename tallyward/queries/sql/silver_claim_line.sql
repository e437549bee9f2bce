SELECT * EXCLUDE (part_d_plan_paid, part_d_patient_paid, drug_cost, records) FROM priced_lines
