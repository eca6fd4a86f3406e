('"' || CASE
    WHEN regexp_matches($1, '["\\\x00-\x1f]') THEN array_to_string(
        list_transform(regexp_extract_all($1, '(?s).'), lambda c: CASE
            WHEN c IN ('"', '\') THEN '\' || c
            WHEN ord(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[ord(c) - 7]
            WHEN ord(c) < 32 THEN printf('\u%04x', ord(c))
            ELSE c
        END),
        ''
    )
    ELSE $1
END || '"')
