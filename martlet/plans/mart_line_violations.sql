-- Line rule violations of the lines offered to the mart after its orders were written.
SELECT * FROM $line_rule_violations
