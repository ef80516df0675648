-- The mentions $1 with the disease that each names, unless that is a generic term.
SELECT * FROM (
    SELECT *, {{first_words parts}} AS disease
    FROM (SELECT *, string_split(mention, ' ') AS parts FROM $1)
) ANTI JOIN generic_terms ON term = disease
