"""Column expressions: record field extraction from parsed citation XML
(``extract``), presence flags and DOI normalisation (``flags``), text helpers
(``text``) and validation rules for dates, DOIs and titles (``validate``)."""
