-- uses: tokens
FROM tokens
