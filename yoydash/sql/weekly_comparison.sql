-- uses: windows, scope, weekly
SELECT * FROM weekly
