-- uses: typed exports
SELECT * FROM lines_typed
