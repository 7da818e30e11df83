-- uses: tokens
SELECT field, id, pos, term FROM tokens
