-- uses: mismatches
FROM mismatches
