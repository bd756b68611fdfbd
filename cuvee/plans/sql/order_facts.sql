-- uses: typed exports
SELECT * FROM facts
