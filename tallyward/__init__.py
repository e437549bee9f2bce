"""Claim and reimbursement analytics for health payers, built on Apache Spark."""
