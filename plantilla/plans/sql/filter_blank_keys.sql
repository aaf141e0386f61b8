-- Reviews whose e-mail has a character other than U+0020.
SELECT * FROM src_evaluaciones WHERE regexp_matches(email, '[^ ]')
