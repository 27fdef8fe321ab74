from basisbook.cli import main

main()
