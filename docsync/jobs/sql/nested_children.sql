-- uses: children
FROM children
