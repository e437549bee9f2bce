"""DataFrame transformations.

The modules at this level are domain-agnostic. Health care business rules are in ``claims`` and ``fhir``.
"""
