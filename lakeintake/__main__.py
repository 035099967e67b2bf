from lakeintake.cli import main

main()
