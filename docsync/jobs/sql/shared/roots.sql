-- uses: versions
SELECT * FROM versions WHERE is_root
